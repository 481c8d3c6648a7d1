import pytest

from flagfall import crosscheck
from flagfall.operators import joins
from flagfall.plans import star
from flagfall.plans.queries import trip_star_schema
from flagfall.quality.not_null import DataTestError
from flagfall.sources.literals import literal_table
from tests.comparing import assert_matches_sql, to_multiset
from tests.rows import trip, trips_frame


def test_facts_join_to_dimensions_on_unique_surrogate_keys(spark, awkward_tables):
    facts_df = trip_star_schema(spark, awkward_tables)
    attributes_df = facts_df.drop("day_key", "pu_zone_key", "do_zone_key", "codes_key")
    assert_matches_sql(
        attributes_df, crosscheck.get_query_sql(star.facts_with_members), awkward_tables
    )
    zone_pairs = to_multiset(facts_df, "pu_zone_key", "pu_location_id") + to_multiset(
        facts_df, "do_zone_key", "do_location_id"
    )
    for pairs in (
        zone_pairs,
        to_multiset(facts_df, "day_key", "trip_day"),
        to_multiset(facts_df, "codes_key", *star.CODE_COLUMNS),
    ):
        assert (
            len(pairs)
            == len({key for key, *_ in pairs} - {None})
            == len({pair[1:] for pair in pairs})
        )


def test_incremental_run_is_append_only_and_duplicate_dimension_keys_are_detected(
    spark, warehouse
):
    def publish(run_id, row, zone_name):
        zones_df = literal_table(
            spark,
            [(1, zone_name, "North")],
            "location_id bigint, zone_name string, district string",
        )
        star.publish_star_schema(warehouse, trips_frame(spark, [row]), zones_df, run_id)
        return to_multiset(
            star.facts_with_members(warehouse),
            "codes_key",
            "pu_zone_key",
            "pu_zone_name",
        )

    first = publish("first", trip(vendorid=None), "Harbour")
    second, rerun = (
        publish("second", trip(payment_type=None), "Renamed") for _ in range(2)
    )
    assert first < second == rerun and len(second) == 2
    day_dim = star.dimension(warehouse, "day")
    day_dim.write(day_dim.read(), "doubled")
    with pytest.raises(DataTestError, match="day key 20240506 has 2 members"):
        star.validate_dimension_keys(warehouse, star.fact_table(warehouse).read())


@pytest.mark.parametrize(
    ("broadcast_limit", "sorted_joins"),
    [(100, 0), (10, 1), (0, 4)],
    ids=["broadcast", "long text", "shuffled"],
)
def test_sort_merge_join_is_used_only_for_dimensions_too_large_to_broadcast(
    spark, warehouse, configure, monkeypatch, capsys, broadcast_limit, sorted_joins
):
    # A synthetic flag value that counts as twenty keys toward the broadcast limit.
    long_flag = "N" * 2000
    trips_df = trips_frame(
        spark, [trip(store_and_fwd_flag=flag) for flag in ("N", "N", None, long_flag)]
    )
    zones_df = literal_table(
        spark,
        [(1, "Harbour", "North")],
        "location_id bigint, zone_name string, district string",
    )
    star.publish_star_schema(warehouse, trips_df, zones_df, "first")
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_limit)
    facts_df = star.facts_with_members(warehouse)
    facts_df.explain()
    assert capsys.readouterr().out.count("SortMergeJoin") == sorted_joins
    assert to_multiset(
        facts_df, "store_and_fwd_flag", "pu_zone_name", "do_zone_name"
    ) == {
        ("N", "Harbour", None): 2,
        (None, "Harbour", None): 1,
        (long_flag, "Harbour", None): 1,
    }
