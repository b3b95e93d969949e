"""Per-poll data-quality checks, expressed as rules and evaluated in one pass.

A rule names a check, its severity and the test applied to each row.  The
evaluator groups the facts once by (poll, duplicate key), so duplicate
counting and every other count come out of the same scan; a second, much
smaller aggregate rolls the groups up per poll.  The ledger drives the
result, so successful polls without any stored rows still get their
total_rows and empty-response checks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_blank
from ..schemas import RAIL_SOURCE, TRIP_SOURCE

VALID_TRAIN_STATUS = ("n", "r", "t")  # running states, compared lower-cased
REQUIRED_TRAIN_FIELDS = ("train_code", "train_status", "train_latitude", "train_longitude",
                         "train_date", "direction")
CHECK_COLUMNS = ["batch_id", "source_name", "check_name", "issue_count", "status", "details",
                 "batch_time"]
LOG_COLUMNS = ["batch_time", "check_name", "issue_count", "status"]


@dataclass(frozen=True)
class Rule:
    """One check: ``kind`` is 'blank', 'null', 'not_in' or 'duplicate'."""
    name: str
    severity: str
    kind: str
    columns: tuple[str, ...]
    values: tuple[str, ...] = ()
    details: str = ""

    def flags(self, row_col) -> Column:
        c = row_col(self.columns[0])
        if self.kind == "blank":
            return is_blank(c)
        if self.kind == "null":
            return c.isNull()
        if self.kind == "not_in":
            # NULL is outside the list too, so no three-valued NOT IN.
            return ~F.coalesce(F.lower(c).isin(*self.values), F.lit(False))
        raise ValueError(self.kind)


TRAIN_RULES = (
    Rule("missing_train_code", "fail", "blank", ("train_code",),
         details="train snapshots with a missing or blank train_code"),
    Rule("duplicate_train_code", "warning", "duplicate", ("train_code",),
         details="train snapshots whose train_code occurs more than once in the poll"),
    Rule("missing_train_latitude", "warning", "null", ("train_latitude",),
         details="train snapshots without a numeric latitude"),
    Rule("missing_train_longitude", "warning", "null", ("train_longitude",),
         details="train snapshots without a numeric longitude"),
    Rule("unexpected_train_status", "warning", "not_in", ("train_status",), VALID_TRAIN_STATUS,
         details="train snapshots whose status is not N, R or T"),
)

TRIP_RULES = (
    Rule("missing_trip_id", "warning", "blank", ("trip_id",),
         details="stop-time updates with a missing or blank trip_id"),
    Rule("missing_route_id", "warning", "blank", ("route_id",),
         details="stop-time updates with a missing or blank route_id"),
    Rule("missing_stop_id", "warning", "blank", ("stop_id",),
         details="stop-time updates with a missing or blank stop_id"),
    Rule("duplicate_trip_stop_time", "warning", "duplicate",
         ("trip_id", "stop_id", "arrival_time_utc", "departure_time_utc"),
         details="stop-time updates repeating trip, stop, arrival and departure time"),
)

# The validator's rules on raw text: coordinates are blank-tested, not parsed.
RAW_TRAIN_RULES = (
    TRAIN_RULES[0], TRAIN_RULES[1],
    Rule("missing_train_latitude", "warning", "blank", ("train_latitude",),
         details="records with a missing or blank latitude"),
    Rule("missing_train_longitude", "warning", "blank", ("train_longitude",),
         details="records with a missing or blank longitude"),
    TRAIN_RULES[4],
)

EMPTY_CHECK = {RAIL_SOURCE: "empty_api_response", TRIP_SOURCE: "empty_feed_response"}


def rule_counts(facts: DataFrame, key: list[str], rules: tuple[Rule, ...],
                presence: tuple[str, ...] = ()) -> DataFrame:
    """Per poll ``key``: ``_rows`` and one count column per rule (and ``_has_<c>`` flags).

    Rows are grouped on (key, duplicate-rule columns); flags of columns in the
    duplicate key are evaluated once per group, the rest summed per group.
    """
    dup = [r for r in rules if r.kind == "duplicate"]
    if len(dup) > 1:
        raise ValueError("at most one duplicate rule per suite")
    dup_cols = list(dup[0].columns) if dup else []
    group_cols = key + dup_cols
    partial = [F.count(F.lit(1)).alias("_n")]
    for i, r in enumerate(rules):
        if r.kind != "duplicate" and r.columns[0] not in dup_cols:
            partial.append(F.count_if(r.flags(F.col)).alias(f"_r{i}"))
    for c in presence:
        partial.append(F.bool_or(F.col(f"_has_{c}")).alias(f"_has_{c}"))
    groups = facts.groupBy(*group_cols).agg(*partial)

    n = F.col("_n")
    final = [F.sum(n).alias("_rows")]
    for i, r in enumerate(rules):
        if r.kind == "duplicate":
            expr = F.sum(F.when(n > 1, n).otherwise(0))
        elif r.columns[0] in dup_cols:
            expr = F.sum(F.when(r.flags(F.col), n).otherwise(0))
        else:
            expr = F.sum(f"_r{i}")
        final.append(expr.cast("bigint").alias(f"_r{i}"))
    for c in presence:
        final.append(F.bool_or(F.col(f"_has_{c}")).alias(f"_has_{c}"))
    return groups.groupBy(*key).agg(*final)


def _check(name, count: Column, status: Column, details: str, keep: Column | None = None):
    fields = [F.lit(name).alias("check_name"), count.cast("bigint").alias("issue_count"),
              status.alias("status"), F.lit(details).alias("details")]
    if keep is not None:
        fields.append(keep.alias("_keep"))
    return F.struct(*fields)


def _rule_check(i: int, r: Rule, keep: Column | None = None):
    count = F.coalesce(F.col(f"_r{i}"), F.lit(0))
    status = F.when(count > 0, F.lit(r.severity)).otherwise(F.lit("pass"))
    return _check(r.name, count, status, r.details, keep)


def _suite_rows(polls: DataFrame, key: list[str], rules: tuple[Rule, ...],
                empty_name: Column | str, gated: bool = False) -> DataFrame:
    """Expand per-poll counts into check rows: total_rows, then empty or the rules."""
    rows = F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint")
    empty_col = F.lit(empty_name) if isinstance(empty_name, str) else empty_name
    total = F.struct(F.lit("total_rows").alias("check_name"), rows.alias("issue_count"),
                     F.lit("info").alias("status"), F.lit("rows stored for the poll").alias("details"),
                     *([F.lit(True).alias("_keep")] if gated else []))
    empty = F.struct(empty_col.alias("check_name"), F.lit(1).cast("bigint").alias("issue_count"),
                     F.lit("fail").alias("status"), F.lit("the poll returned no rows").alias("details"),
                     *([F.lit(True).alias("_keep")] if gated else []))
    if gated:
        present = {c: F.coalesce(F.col(f"_has_{c}"), F.lit(False)) for c in REQUIRED_TRAIN_FIELDS}
        drift = [_check(f"missing_column_{c}", F.lit(1), F.lit("fail"),
                        f"no record of the poll has {c}", ~present[c])
                 for c in REQUIRED_TRAIN_FIELDS]
        checks = drift + [_rule_check(i, r, present[r.columns[0]]) for i, r in enumerate(rules)]
    else:
        checks = [_rule_check(i, r) for i, r in enumerate(rules)]
    arr = F.when(rows == 0, F.array(total, empty)).otherwise(F.array(total, *checks))
    if gated:
        arr = F.transform(F.filter(arr, lambda s: s["_keep"]), lambda s: s.dropFields("_keep"))
    # Number the checks of each poll in suite order; stored check ids use it.
    arr = F.transform(arr, lambda s, i: s.withField("check_ordinal", i + 1))
    return polls.select(*key, F.inline(arr))


def _ledger_suite(batches: DataFrame, facts: DataFrame, source: str,
                  rules: tuple[Rule, ...], ordinal: bool = False) -> DataFrame:
    polls = (batches.filter((F.col("status") == "success") & (F.col("source_name") == source))
             .select("batch_id", "source_name", "batch_time"))
    counts = rule_counts(facts, ["batch_id"], rules)
    joined = polls.join(counts, "batch_id", "left")
    return _suite_rows(joined, ["batch_id", "source_name", "batch_time"], rules,
                       EMPTY_CHECK[source]).select(*CHECK_COLUMNS,
                                                   *(["check_ordinal"] if ordinal else []))


def train_quality_suite(batches: DataFrame, trains: DataFrame, source: str = RAIL_SOURCE,
                        ordinal: bool = False) -> DataFrame:
    """Rail checks per successful poll: total_rows, then empty_api_response or five checks."""
    return _ledger_suite(batches, trains, source, TRAIN_RULES, ordinal)


def trip_quality_suite(batches: DataFrame, updates: DataFrame, source: str = TRIP_SOURCE,
                       ordinal: bool = False) -> DataFrame:
    """Trip checks per successful poll: total_rows, then empty_feed_response or four checks."""
    return _ledger_suite(batches, updates, source, TRIP_RULES, ordinal)


def _only(suite: DataFrame, *names: str) -> DataFrame:
    return suite.filter(F.col("check_name").isin(*names))


def _subset(rules: tuple[Rule, ...], *names: str) -> tuple[Rule, ...]:
    """Only the named rules, so a single check does not pay for the others' grouping."""
    return tuple(r for r in rules if r.name in names)


def check_total_rows(batches: DataFrame, trains: DataFrame, updates: DataFrame) -> DataFrame:
    """total_rows of every successful poll of both feeds, 0 when nothing is stored."""
    return _only(_both_feeds(batches, trains, updates), "total_rows")


def check_empty_batch(batches: DataFrame, trains: DataFrame, updates: DataFrame) -> DataFrame:
    """The failing empty-response check of successful polls that stored no rows."""
    return _only(_both_feeds(batches, trains, updates), *EMPTY_CHECK.values())


def _both_feeds(batches, trains, updates) -> DataFrame:
    return (_ledger_suite(batches, trains, RAIL_SOURCE, ())
            .unionByName(_ledger_suite(batches, updates, TRIP_SOURCE, ())))


def _rail_only(batches, trains, name) -> DataFrame:
    return _only(_ledger_suite(batches, trains, RAIL_SOURCE, _subset(TRAIN_RULES, name)), name)


def _trip_only(batches, updates, *names) -> DataFrame:
    return _only(_ledger_suite(batches, updates, TRIP_SOURCE, _subset(TRIP_RULES, *names)),
                 *names)


def check_missing_train_code(batches, trains) -> DataFrame:
    return _rail_only(batches, trains, "missing_train_code")


def check_duplicate_train_code(batches, trains) -> DataFrame:
    return _rail_only(batches, trains, "duplicate_train_code")


def check_missing_train_latitude(batches, trains) -> DataFrame:
    return _rail_only(batches, trains, "missing_train_latitude")


def check_missing_train_longitude(batches, trains) -> DataFrame:
    return _rail_only(batches, trains, "missing_train_longitude")


def check_train_status(batches, trains) -> DataFrame:
    return _rail_only(batches, trains, "unexpected_train_status")


def check_missing_trip_fields(batches, updates) -> DataFrame:
    return _trip_only(batches, updates, "missing_trip_id", "missing_route_id", "missing_stop_id")


def check_duplicate_trip_stop_time(batches, updates) -> DataFrame:
    return _trip_only(batches, updates, "duplicate_trip_stop_time")


# Raw validation on decoded records (fields MAP<STRING,STRING> with
# standardised keys): a field absent from a record reads as NULL, and value
# checks run only for fields that some record of the poll carries.

def raw_record_columns(records: DataFrame) -> DataFrame:
    cols = [F.col("fields")[c].alias(c) for c in REQUIRED_TRAIN_FIELDS]
    has = [F.map_contains_key("fields", c).alias(f"_has_{c}") for c in REQUIRED_TRAIN_FIELDS]
    return records.select("batch_time", *cols, *has)


def raw_train_quality_suite(polls: DataFrame, records: DataFrame) -> DataFrame:
    """The validator's checks per readable poll (``polls``: one row per batch_time).

    total_rows; empty_api_response alone for a poll without records; else
    missing_column_<c> for required fields no record has, then the value
    checks of the fields present.
    """
    counts = rule_counts(raw_record_columns(records), ["batch_time"], RAW_TRAIN_RULES,
                         presence=REQUIRED_TRAIN_FIELDS)
    joined = polls.select("batch_time").join(counts, "batch_time", "left")
    return _suite_rows(joined, ["batch_time"], RAW_TRAIN_RULES, EMPTY_CHECK[RAIL_SOURCE],
                       gated=True).select(*LOG_COLUMNS)


def check_required_train_fields(polls: DataFrame, records: DataFrame) -> DataFrame:
    """Schema drift: one failing row per required field that no record of a poll has."""
    return (raw_train_quality_suite(polls, records)
            .filter(F.col("check_name").startswith("missing_column_")))


def check_raw_train_coordinates(polls: DataFrame, records: DataFrame) -> DataFrame:
    """Blank raw latitude and longitude text per poll, for fields some record has."""
    return (raw_train_quality_suite(polls, records)
            .filter(F.col("check_name").isin("missing_train_latitude", "missing_train_longitude")))
