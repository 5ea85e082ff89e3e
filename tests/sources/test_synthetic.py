"""Check that synthetic data is deterministic and has the expected schema and distributions."""

import re
from collections import Counter

import pytest

from kithwork.sources import queries, synthetic
from kithwork.sources.feeds import ACTIVITY, FOLLOWS, PROFILES
from kithwork.sources.tables import Tables
from tests.support import rows


def test_profile_schema_and_distribution(spark):
    profiles = synthetic.generate_profiles(spark, 4000)
    assert profiles.schema.simpleString() == PROFILES.schema.simpleString()
    records = rows(profiles)
    assert [record[0] for record in records] == list(range(1, 4001))
    assert {record[3] for record in records} == set(range(1, 51))
    vocab_records = [record for record in records if record[1] in synthetic.NICKNAMES]
    assert len(vocab_records) == pytest.approx(2000, rel=0.1)
    assert {record[2] for record in vocab_records} == set(synthetic.JOB_TITLES)
    assert {record[4] for record in vocab_records} == set(synthetic.HOBBIES)
    tokens = [
        record[col_idx]
        for record in set(records) - set(vocab_records)
        for col_idx in (1, 2, 4)
    ]
    assert len(set(tokens)) == len(tokens)
    assert all(re.fullmatch("[A-Za-z0-9]{15}", token) for token in tokens)


@pytest.mark.parametrize(
    ("generate", "feed", "phrases"),
    [
        (synthetic.generate_follows, FOLLOWS, synthetic.DESCRIPTIONS),
        (synthetic.generate_activity, ACTIVITY, synthetic.ACTION_TYPES),
    ],
)
def test_events_are_uniform_over_pairs_of_distinct_users(
    spark, generate, feed, phrases
):
    events = generate(spark, 3, 6000)
    assert events.schema.simpleString() == feed.schema.simpleString()
    ids, actors, targets, hours, texts = zip(
        *rows(events.select(*feed.integer_columns, *feed.text_columns))
    )
    assert ids == tuple(range(1, 6001))
    uniform_counts = {(a, b): 1000 for a in (1, 2, 3) for b in (1, 2, 3) if a != b}
    assert Counter(zip(actors, targets)) == pytest.approx(uniform_counts, rel=0.15)
    assert 1 <= min(hours) < 5000 and 995_000 < max(hours) <= 1_000_001
    assert all(
        text in phrases or re.fullmatch("[A-Za-z0-9]{40}", text) for text in texts
    )


def test_rows_depend_on_seed_but_not_partitioning(spark):
    small_sample, large_sample = (
        rows(synthetic.generate_follows(spark, 50, n)) for n in (100, 1000)
    )
    assert small_sample == large_sample[:100]
    assert small_sample != rows(synthetic.generate_follows(spark, 50, 100, seed=1))


def test_generate_follows_requires_at_least_two_users(spark):
    with pytest.raises(ValueError, match="two users"):
        synthetic.generate_follows(spark, 1, 10)


def test_synthetic_profiles_preserve_ids_and_regions(spark, data):
    source_df = Tables(spark, data).profiles
    synthetic_df = queries.synthetic_profiles(spark, data)
    assert synthetic_df.dtypes == source_df.dtypes
    preserved_cols = PROFILES.integer_columns
    assert rows(synthetic_df.select(*preserved_cols)) == rows(
        source_df.select(*preserved_cols)
    )
    assert synthetic_df.join(source_df, "nickname").isEmpty()


@pytest.mark.parametrize(
    ("query", "table", "feed"),
    [
        (queries.synthetic_follows, "follow_edges", FOLLOWS),
        (queries.synthetic_activity, "activity_log", ACTIVITY),
    ],
)
def test_synthetic_events_preserve_degrees_but_not_pairs(
    spark, data, query, table, feed
):
    record_id, actor, target, hour = feed.integer_columns
    source_df = Tables(spark, data).read(table)
    synthetic_df = query(spark, data)
    assert synthetic_df.dtypes == source_df.dtypes
    for preserved_cols in ([record_id, actor, hour], [target]):
        assert rows(synthetic_df.select(*preserved_cols)) == rows(
            source_df.select(*preserved_cols)
        )
    source_df = source_df.distinct()
    synthetic_df = synthetic_df.distinct()
    assert synthetic_df.count() == source_df.count()
    assert (
        synthetic_df.join(source_df, [record_id, target]).count()
        <= source_df.count() / 4
    )
