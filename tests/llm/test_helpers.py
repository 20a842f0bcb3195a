"""Tests for the distributed helpers shared by corpus operators."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, spark_partition_id, when

from tests.checks import sorted_tuples
from tests.llm import brute_force, invented
from tillsight.llm import census, groups
from tillsight.llm.arrays import WordIndex, slice_by_bytes
from tillsight.llm.components import connected_components
from tillsight.llm.corpus import bounded_sample, extract_host
from tillsight.llm.substrings import AnchorCover
from tillsight.session import create_small_dataframe


@given(st.lists(st.none() | st.text("ab\0é \n\x0b\x1c", max_size=40), min_size=1))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    word_index = WordIndex(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in brute_force.split_words(text)]
    assert word_index.counts.tolist() == [
        len(brute_force.split_words(text)) for text in texts
    ]
    assert (
        len(set(zip(expected, word_index.hashes)))
        == len(set(expected))
        == len(set(word_index.hashes))
    )


def test_slice_by_bytes_covers_batch_in_bounded_chunks():
    slices = list(slice_by_bytes(pa.array(["x" * 6, None, "x" * 6, "x" * 50, "x"]), 10))
    assert slices == [slice(0, 3), slice(3, 4), slice(4, 5)]


@pytest.mark.parametrize("links_per_task", [150, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(400)] + [(2_000, n) for n in range(1_000, 1_400)]
    edges += [(-rng.randrange(500), -rng.randrange(500)) for _ in range(300)]
    components_df = connected_components(
        create_small_dataframe(spark, edges, "a long, b long"), links_per_task
    )
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert sorted_tuples(components_df) == sorted(expected.items())


def test_skewed_key_is_spread_across_partitions(spark, many_partitions):
    skewed_df = spark.range(8_000).withColumn(
        "key", when(col("id") % 4 == 0, col("id")).otherwise(1)
    )
    counts_df = groups.with_group_aggregates(skewed_df, ["key"], "id", size=count("*"))
    assert sorted_tuples(counts_df.groupBy("size").count()) == [
        (1, 2_000),
        (6_000, 6_000),
    ]
    joined_df = groups.skew_join(
        skewed_df, spark.range(1, 2).toDF("key"), ["key"], "id"
    )
    for result_df in (counts_df, joined_df):
        partition_sizes = [
            size
            for _, size in sorted_tuples(
                result_df.groupBy(spark_partition_id()).count()
            )
        ]
        assert max(partition_sizes) < 3_000


def test_passage_shared_by_all_documents_does_not_skew_buckets(spark):
    docs_df = invented.create_documents_df(spark, ["w " * 13] * 3_000)

    def report_bucket_size(
        postings: census.BucketPostings,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bucket size per posting (negated for the first document) and the doc IDs."""
        return (
            np.where(postings.seen_earlier, 1, -1) * len(postings.keys),
            postings.doc_ids,
        )

    matches_df = census.match_fingerprints(
        docs_df, 30, AnchorCover.for_window(13).anchors, report_bucket_size
    )
    first_size, *later_sizes = (
        size for _, (size,) in sorted_tuples(matches_df, "id", "found")
    )
    assert (
        first_size < 0 < min(later_sizes)
        and len(later_sizes) == 2_999
        and max(later_sizes) < 200
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        sorted_tuples(bounded_sample(spark.range(0, 5_000, 1, n), "id", 50))
        for n in (1, 7)
    ]
    assert len(samples[0]) == 50 and samples[0] == samples[1]


def test_extracts_host_from_edge_case_urls(spark):
    expected_hosts = {
        "HTTP://me:x@A.Example.org.:80/b?c": "a.example.org",
        "b.org/x": "b.org",
        "/x": "",
        None: "",
    }
    urls_df = create_small_dataframe(spark, zip(expected_hosts), "url string")
    assert dict(urls_df.select("url", extract_host("url")).collect()) == expected_hosts
