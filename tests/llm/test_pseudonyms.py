import ipaddress
import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from martflow.llm import queries
from martflow.llm.pseudonyms import (
    feistel_permute,
    pseudonym_report,
    pseudonymize_documents,
)
from tests.helpers import data_dir, sort_rows, get_physical_plan, collect_sorted
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text

# The secret and all PII and keys below are synthetic test data.
SECRET = "only for tests"
PII_SAMPLES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "078-05-1120": "ssn",
    "+1 (017) 555-7713": "phone",
    "017-555-7713": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.255": "ip_address",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "February 29, 2024": "date",
    "29 February 2024": "date",
    "Ana.Müller+x@mail7.example.com": "email",
    "ana.müller+x@mail7.example.com": "email",
    "AKIA" + "MADEUPFORATESTXY": "access_key",
    "0123456789abcdef" * 2: "hex_secret",
}
NON_PII_SAMPLES = [
    "4111111111111112",
    "DE88370400440532013000",
    "000-12-3456",
    "666-12-3456",
    "300.1.2.3",
    "1.2.3.4.5",
    "2023-02-29",
    "1850-01-01",
    "31.04.2020",
    "0.5555555555554444",
    "version 4.0, page 12345, +3 2",
    "name@host",
]


def rewrite(spark, texts, secret=SECRET):
    report = pseudonym_report(
        make_documents_df(spark, enumerate(texts)).repartition(2), secret
    )
    return dict(zip(texts, sorted(report.collect())))


def shape(text):
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in text
    )


@pytest.fixture(scope="module")
def new(spark):
    rows_by_text = rewrite(spark, [f'see "{value}".' for value in PII_SAMPLES])
    assert [row.kinds for row in rows_by_text.values()] == [
        [pii_type] for pii_type in PII_SAMPLES.values()
    ]
    return {
        value: row.text.removeprefix('see "').removesuffix('".')
        for value, row in zip(PII_SAMPLES, rows_by_text.values())
    }


def test_pseudonyms_differ_from_originals_and_preserve_format(new):
    assert all(new[value] != value for value in PII_SAMPLES)
    assert all(
        shape(new[value]) == shape(value)
        for value in PII_SAMPLES
        if "February" not in value
    )


def test_pseudonyms_pass_checksum_and_range_validation(new):
    for card in (
        value for value, pii_type in PII_SAMPLES.items() if pii_type == "card"
    ):
        digits = [int(digit) for digit in reversed(re.findall(r"\d", new[card]))]
        assert (
            sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
        ) % 10 == 0
    iban = new["GB82 WEST 1234 5698 7654 32"].replace(" ", "")
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )
    assert ipaddress.IPv4Address(new["192.0.2.255"])
    assert re.fullmatch(
        r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", new["078-05-1120"]
    )


def test_pseudonyms_are_consistent_across_formats(new):
    assert new["4111 1111 1111 1111"].replace(" ", "") == new["4111111111111111"]
    assert re.findall(r"\d", new["+1 (017) 555-7713"]) == [
        "1",
        *re.findall(r"\d", new["017-555-7713"]),
    ]
    assert (
        new["Ana.Müller+x@mail7.example.com"].lower()
        == new["ana.müller+x@mail7.example.com"]
    )
    date_formats = {
        "29.02.2024": "%d.%m.%Y",
        "02/29/2024": "%m/%d/%Y",
        "February 29, 2024": "%B %d, %Y",
    }
    dates = {
        datetime.strptime(new[value], date_format).date()
        for value, date_format in date_formats.items()
    }
    assert dates == {date.fromisoformat(new["2024-02-29"])}


def test_different_secret_produces_different_pseudonyms(spark, new):
    assert all(
        row.text != new[value]
        for value, row in rewrite(spark, list(PII_SAMPLES), "another one").items()
    )


def test_values_failing_validation_are_unchanged(spark):
    assert [
        (row.text, row.n_replaced) for row in rewrite(spark, NON_PII_SAMPLES).values()
    ] == [(t, 0) for t in NON_PII_SAMPLES]


def test_feistel_network_is_invertible_permutation_of_full_domain(spark):
    domain_df = spark.range(7 * 10 * 3).select(
        F.expr("array(id % 7, id div 7 % 10, id div 70)").alias("plain")
    )
    permuted_df = domain_df.withColumn(
        "permuted", feistel_permute(F.col("plain"), F.lit([7, 10, 3]), "key")
    )
    round_trip_df = permuted_df.withColumn(
        "back",
        feistel_permute(F.col("permuted"), F.lit([7, 10, 3]), "key", inverse=True),
    )
    original, permuted, restored = zip(*round_trip_df.collect())
    assert sorted(permuted) == sorted(original) and restored == original
    assert sum(before == after for before, after in zip(original, permuted)) < 8


def test_pseudonymization_round_trips_and_preserves_other_columns(spark):
    long_text = ", ".join(
        [*PII_SAMPLES, *NON_PII_SAMPLES, "010.001.002.003", generate_text(1, 2000)] * 20
    )
    long_text += "7" * 100_000 + " a.b" * 50_000
    docs = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (1, long_text), (2, "2024-02-29T10:00:00")]
    ).repartition(2)
    pseudonymized_docs = spark.createDataFrame(
        pseudonymize_documents(docs, SECRET).toArrow()
    )
    assert collect_sorted(
        pseudonymized_docs.where("doc_id IS NULL OR doc_id > 2"), "doc_id", "text"
    ) == sort_rows(EDGE_CASE_ROWS)
    assert not any(
        value in text
        for (text,) in collect_sorted(pseudonymized_docs.where("doc_id <= 2"), "text")
        for value in PII_SAMPLES
    )
    assert collect_sorted(
        pseudonymize_documents(pseudonymized_docs, SECRET, restore=True)
    ) == collect_sorted(docs)
    assert pseudonym_report(make_documents_df(spark, []), SECRET).count() == 0


def test_query_replaces_all_emails_ips_and_phone_numbers_without_python_udfs(
    spark, source
):
    report = queries.pii_pseudonyms(spark, str(data_dir("sf0.001")))
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(report))
    before, after = (
        dict(collect_sorted(df, "doc_id", "text"))
        for df in (source.read("documents"), report)
    )
    pii_pattern = r"[\w.]+@[\w.]+\.com|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b"
    pii_matches = [
        (doc_id, value)
        for doc_id, text in before.items()
        for value in re.findall(pii_pattern, text)
    ]
    assert pii_matches and not any(
        value in after[doc_id] for doc_id, value in pii_matches
    )
