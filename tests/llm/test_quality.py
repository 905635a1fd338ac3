import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martflow.llm import queries
from martflow.llm.quality import (
    fit_beta_prior,
    host_of,
    evaluate_quality,
    drop_low_quality,
)
from tests.helpers import assert_maps, data_dir, make_df, sort_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def measure_by_brute_force(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def make_host_documents_df(spark, doc_counts_by_host):
    host_texts = [
        (host, generate_text((host, i), 30 if i < n_good else 3))
        for host, (n_good, n_bad) in doc_counts_by_host.items()
        for i in range(n_good + n_bad)
    ]
    rows = [(doc_id, *host_text) for doc_id, host_text in enumerate(host_texts)]
    return with_conflicting_columns(
        make_df(spark, "doc_id long, source string, text string", *rows)
    )


def test_metrics_match_brute_force_on_edge_cases(spark):
    rng = random.Random(3)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "\n",
        "a\n",
        " \n",
        "é#",
        "<\t",
        "\r\n",
        "a_word_of_more_than_sixteen_bytes ",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 120))))
        for doc_id in range(300)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (400, "a " * 8),
        (401, "a " * 9),
        (402, (generate_text(1, 50_000) + "\n") * 3),
    ]
    report = evaluate_quality(
        make_documents_df(spark, rows).withColumn("source", F.lit(None).cast("string"))
    )
    assert collect_sorted(report, *METRIC_COLUMNS) == sort_rows(
        measure_by_brute_force(*row) for row in rows
    )


def test_query_matches_brute_force_and_separates_high_and_low_quality(spark):
    input_dir = data_dir("sf0.01")
    table = pq.read_table(input_dir / "documents.parquet").to_pydict()
    report = queries.host_quality(spark, str(input_dir))
    assert collect_sorted(report, *METRIC_COLUMNS) == sort_rows(
        map(measure_by_brute_force, table["doc_id"], table["text"])
    )
    labelled_df = report.filter(~F.col("base_failed")).join(
        spark.read.parquet(str(input_dir / "labels.parquet")), "doc_id"
    )
    retention_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.97 and retention_rates[0] < 0.25


def test_drops_entire_low_quality_host_unless_sample_is_small(spark, no_broadcast):
    doc_counts_by_host = {
        f"site{i}.example": (38 - i % 5, 2 + i % 5) for i in range(60)
    }
    doc_counts_by_host |= {
        "large.example": (2700, 300),
        "https://www.Spam.example/a": (10, 90),
        "tiny": (1, 2),
        None: (1, 50),
    }
    docs = make_host_documents_df(spark, doc_counts_by_host)
    filtered_docs = drop_low_quality(docs)
    assert filtered_docs.schema.names == docs.schema.names
    expected = {
        host: n_good
        for host, (n_good, _) in doc_counts_by_host.items()
        if "Spam" not in str(host)
    }
    assert dict(filtered_docs.groupBy("source").count().collect()) == expected


def test_keeps_good_documents_when_all_hosts_are_equally_low_quality(spark):
    assert (
        drop_low_quality(
            make_host_documents_df(spark, {"one": (3, 9), "other": (2, 8)})
        ).count()
        == 5
    )


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = random.Random(2)
    sizes_and_rates = [
        (rng.choice([2, 10, 100]), rng.betavariate(2, 8)) for _ in range(8000)
    ]
    host_counts = [
        (size, sum(rng.random() < rate for _ in range(size)))
        for size, rate in sizes_and_rates
    ]
    hosts = make_df(spark, "host_documents long, host_failures long", *host_counts)
    assert fit_beta_prior(hosts, 1000) == pytest.approx((2, 8), rel=0.25)


def test_extracts_host_from_urls_and_bare_hostnames(spark):
    expected = {
        "HTTP://me@www.A.example:80/x@y?z": "a.example",
        " crawl7 ": "crawl7",
        "": None,
        None: None,
    }
    assert_maps(spark, host_of, expected)


def test_drop_low_quality_handles_empty_input(spark):
    assert drop_low_quality(make_host_documents_df(spark, {})).count() == 0
