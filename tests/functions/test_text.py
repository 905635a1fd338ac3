from martflow.functions import text
from martflow.functions.names import column, resolve_column_name
from tests.helpers import assert_maps, make_df


def test_missing_tokens_require_exact_match(spark):
    assert len(set(text.MISSING_TOKENS)) == 19
    present_values = {
        " ": True,
        " N/A": True,
        "none": True,
        "-": True,
        "NAN": True,
        "Street 1": True,
    }
    assert_maps(
        spark,
        text.is_present,
        {None: False, **dict.fromkeys(text.MISSING_TOKENS, False), **present_values},
    )
    assert_maps(
        spark,
        text.null_tokens,
        {None: None, "": None, "N/A": None, " N/A": " N/A", "007": "007"},
    )


def test_null_tokens_accepts_custom_tokens(spark):
    assert_maps(
        spark, lambda col: text.null_tokens(col, ["?"]), {"?": None, "N/A": "N/A"}
    )


def test_name_key_trims_only_spaces_and_uppercases_unicode(spark):
    assert_maps(
        spark,
        text.name_key,
        {" Kirudemiré ": "KIRUDEMIRÉ", "a\t": "A\t", "": "", None: None},
    )


def test_digits_only_keeps_ascii_digits(spark):
    assert_maps(
        spark, text.digits_only, {"$1,2.5m": "125", "٣4": "4", "none": "", None: None}
    )


def test_placeholder_to_zero_replaces_only_standalone_dash(spark):
    assert_maps(
        spark, text.placeholder_to_zero, {"-": "0", "-5": "-5", " -": " -", None: None}
    )


def test_resolves_column_names_with_special_characters(spark):
    df = make_df(spark, "a int, b int, c int", (1, 2, 3)).toDF(
        "Persons (no.)", "odd`name", "categories/0"
    )
    assert tuple(df.select(*map(column, df.columns)).first()) == (1, 2, 3)
    assert resolve_column_name(df, "categories_0") == "categories/0"
    assert resolve_column_name(df, "absent") == "absent"
