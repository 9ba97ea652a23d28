"""Test that the quarantine release load validates claims without shuffling them and detects every new record."""

from datetime import date

from lakeworks.plans.quarantine_release import QuarantineReleaseLoad
from tests.support import assert_rows, measure_shuffle_bytes

MONDAY = date(2025, 6, 2)
FRIDAY = date(2025, 6, 6)


def test_already_loaded_and_valid_claims_are_not_shuffled(spark, tmp_path, as_if_large):
    # Each synthetic description is about 2 KB of text that shuffle compression cannot shrink.
    claims = spark.range(2000).selectExpr(
        "id AS arrival_no",
        f"if(id < 1000, DATE '{MONDAY}', DATE '{FRIDAY}') AS arrived_on",
        "string(id % 200) AS policy_id",
        f"DATE '{MONDAY}' AS claim_date",
        "1 AS claim_amount",
        "array_join(transform(sequence(1, 16), n -> sha2(string(id * 16 + n), 512)), '') AS description",
    )
    load = QuarantineReleaseLoad(spark, str(tmp_path))
    policies = spark.range(199).selectExpr("string(id) AS policy_id")
    load.run(claims.filter("arrival_no < 1000"), policies, MONDAY)
    assert measure_shuffle_bytes(lambda: load.run(claims, policies, FRIDAY)) < 500_000
    assert (load.target.read().count(), load.quarantine.read().count()) == (1990, 10)


def test_backdated_and_undated_records_are_loaded_once(spark, frame, tmp_path):
    initial = [(5, FRIDAY), (6, None)]
    late = [(1, MONDAY), (1, MONDAY), (2, FRIDAY), (7, None), (None, MONDAY)]
    schema = "arrival_no long, arrived_on date, policy_id string, claim_date date, claim_amount int"
    load = QuarantineReleaseLoad(spark, str(tmp_path))
    policies = frame("policy_id string", ("P1",))
    for records, new_row_count in (
        (initial, 2),
        (initial + late, 5),
        (initial + late, 0),
    ):
        claims = frame(schema, *((*record, "P1", None, 1) for record in records))
        assert load.run(claims, policies, FRIDAY) == (new_row_count, 0, 0)
    assert_rows(load.target.read().select("arrival_no", "arrived_on"), initial + late)
