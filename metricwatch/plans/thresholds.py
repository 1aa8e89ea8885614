"""Deduplicate, join, update and audit the threshold table."""

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.operators.blocks import Blocks
from metricwatch.operators.frames import count_window, frame_lag
from metricwatch.operators.lookup import lookup_join
from metricwatch.operators.running import as_of_lookup, running_aggregate
from metricwatch.rule import DEFAULT_RULE, AlertRule
from metricwatch.sources.scratch import materialize
from metricwatch.sources.versioned import VersionedTable


def latest_threshold(order_by: str | None, rule: AlertRule = DEFAULT_RULE) -> Column:
    """Build an aggregate that selects the threshold with the greatest ``order_by``, breaking ties by highest value."""
    threshold = _coalesce_threshold(rule)
    return (
        F.max_by(threshold, F.struct(order_by, threshold))
        if order_by
        else F.max(threshold)
    )


def resolve_thresholds(
    thresholds: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Deduplicate to one ``threshold`` per non-null hostname, using the latest ``version`` if that column exists."""
    has_version = "version" in map(str.lower, thresholds.columns)
    threshold = latest_threshold("version" if has_version else None, rule)
    return (
        _drop_null_hostnames(thresholds)
        .groupBy("hostname")
        .agg(threshold.alias("threshold"))
    )


def attach_thresholds(
    rows: DataFrame,
    thresholds: DataFrame,
    rule: AlertRule = DEFAULT_RULE,
    *,
    spread_by: Sequence[str] = ("seq",),
    blocks: Blocks | None = None,
    count: Callable[[], int] | None = None,
) -> DataFrame:
    """Join each row to its host's ``threshold`` and add a ``matched`` flag.

    No rows are dropped or duplicated: unmatched hosts get the rule's default threshold. The
    keyword-only arguments are passed to ``lookup_join``.
    """
    host_thresholds = resolve_thresholds(thresholds, rule).withColumn(
        "matched", F.lit(True)
    )
    joined = lookup_join(
        rows.drop("threshold", "matched"),
        host_thresholds,
        ["hostname"],
        spread_by,
        blocks,
        count,
    )
    return joined.fillna({"threshold": rule.default_threshold, "matched": False})


def add_default_threshold(
    samples: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Set ``threshold`` to the default on every sample, overwriting any existing value."""
    return samples.withColumn("threshold", F.lit(rule.default_threshold))


def attach_thresholds_as_of(
    samples: DataFrame,
    thresholds: DataFrame,
    edits: DataFrame,
    rule: AlertRule = DEFAULT_RULE,
    clock: str = "proc_ts",
    tiebreakers: Sequence[str] = ("seq",),
) -> DataFrame:
    """Add the host's ``threshold`` in effect at each sample's ``clock``, via an as-of join on the table and edit log."""
    changes = _table_as_changes(thresholds, rule).unionByName(
        _edits_as_changes(edits, rule)
    )
    joined = as_of_lookup(
        samples,
        changes,
        ["hostname"],
        [clock, *tiebreakers],
        ["edited_at", "edit_id"],
        "threshold",
    )
    return joined.fillna({"threshold": rule.default_threshold})


def lowest_thresholds(
    thresholds: DataFrame, edits: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Return a lower bound on each host's threshold: the minimum across the table, the edit log and the default."""
    changes = _table_as_changes(thresholds, rule).unionByName(
        _edits_as_changes(edits, rule)
    )
    min_threshold = F.least(F.min("threshold"), F.lit(rule.default_threshold))
    return changes.groupBy("hostname").agg(min_threshold.alias("threshold"))


def apply_edits(
    thresholds: DataFrame, edits: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Apply an edit log to the threshold table, returning ``hostname``, ``threshold`` and ``last_edit_id``."""
    return _drop_deleted_hosts(
        _get_latest_changes(
            _table_as_changes(thresholds, rule).unionByName(
                _edits_as_changes(edits, rule)
            )
        )
    )


class ThresholdTable:
    """A persistent threshold table with one row per host, updated by merging edit logs.

    It tracks each host's latest change, including tombstones for deleted hosts. Merges are therefore
    idempotent, and a log can be applied in any number of batches and in any order. A null input
    threshold is stored as ``rule.null_threshold``.
    """

    _SCHEMA = "hostname STRING, edited_at TIMESTAMP_NTZ, edit_id BIGINT, threshold INT"

    def __init__(self, spark: SparkSession, path: str, rule: AlertRule = DEFAULT_RULE):
        self._changes = VersionedTable(spark, path, self._SCHEMA)
        self._rule = rule

    def create(self, thresholds: DataFrame) -> None:
        """Initialize the table from ``thresholds``, deduplicated by host. Do nothing if it already exists."""
        if not self._changes.versions():
            self._changes.write(_table_as_changes(thresholds, self._rule))

    def merge(self, edits: DataFrame) -> None:
        """Apply inserts, updates and deletes atomically."""
        self._changes.write(
            _get_latest_changes(
                self._changes.read().unionByName(_edits_as_changes(edits, self._rule))
            )
        )

    def read(self) -> DataFrame:
        """Return the current threshold and ``last_edit_id`` of each non-deleted host."""
        return _drop_deleted_hosts(self._changes.read())


def threshold_history(
    thresholds: DataFrame, edits: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Build each host's SCD Type 2 threshold history, with ``valid_from`` inclusive and ``valid_to`` exclusive.

    The first period has a null start and the last a null end. For edits with the same timestamp, only the
    highest ``edit_id`` applies. An edit that leaves the value unchanged does not start a new period.
    """
    edit_changes = _edits_as_changes(edits, rule)
    # A change with a null timestamp and threshold seeds the first period for hosts that appear only in the edit log.
    seed_rows = edit_changes.select("hostname")
    changes = (
        _table_as_changes(thresholds, rule)
        .unionByName(edit_changes)
        .unionByName(seed_rows, allowMissingColumns=True)
        .groupBy("hostname", "edited_at")
        .agg(F.max(F.struct("edit_id", "threshold"))["threshold"].alias("threshold"))
        .fillna({"threshold": rule.default_threshold})
    )
    blocks = Blocks.plan(changes, ["hostname"], ["edited_at"])
    period_starts = (
        count_window(changes, ["hostname"], ["edited_at"], ["threshold"], 2, blocks)
        .filter(~frame_lag(1)["threshold"].eqNullSafe(F.col("threshold")))
        .withColumn("start_no", F.lit(1).cast("long"))
    )
    # Each threshold change opens a new period and closes the previous one.
    is_period_start = F.col("period_no") == F.col("start_no")
    return (
        running_aggregate(
            period_starts, ["hostname"], ["edited_at"], "start_no", blocks=blocks
        )
        .withColumn("period_no", F.explode(F.array(F.col("start_no") - 1, "start_no")))
        .filter(F.col("period_no") > 0)
        .groupBy("hostname", "period_no")
        .agg(
            F.max(F.when(is_period_start, F.col("threshold"))).alias("threshold"),
            F.max(F.when(is_period_start, F.col("edited_at"))).alias("valid_from"),
            F.max(F.when(~is_period_start, F.col("edited_at"))).alias("valid_to"),
        )
    )


def audit_thresholds(
    samples: DataFrame, thresholds: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Return one ``finding`` per configured or reporting host, using the first match below.

    ``unused``: sends no samples. ``near_miss``: matches only after trimming spaces and ignoring
    case. ``default``: not configured. ``ambiguous``: its latest rows conflict. ``always_fires``:
    threshold is at most 0. ``unreachable``: threshold is above 100. Otherwise ``ok``.
    """
    threshold = _coalesce_threshold(rule)
    latest_max = latest_threshold("version", rule)
    latest_min = F.max_by(threshold, F.struct("version", -threshold.cast("long")))
    configured_hosts = (
        _drop_null_hostnames(thresholds)
        .groupBy("hostname")
        .agg(
            F.count("*").alias("config_rows"),
            latest_max.alias("threshold"),
            (latest_max != latest_min).alias("disagrees"),
        )
    )
    reporting_hosts = materialize(
        _drop_null_hostnames(samples)
        .groupBy("hostname")
        .agg(F.count("*").alias("samples"))
    )
    hosts = configured_hosts.join(reporting_hosts, "hostname", "full").fillna(
        {"config_rows": 0, "samples": 0, "threshold": rule.default_threshold}
    )

    normalized_name = F.translate(
        F.trim("hostname"), string.ascii_uppercase, string.ascii_lowercase
    )
    configured_names = (
        _drop_null_hostnames(thresholds)
        .select(normalized_name.alias("spelling"))
        .distinct()
        .withColumn("is_listed", F.lit(True))
    )
    hosts = lookup_join(
        hosts.withColumn("spelling", normalized_name),
        configured_names,
        ["spelling"],
        ["hostname"],
    )
    finding = (
        F.when(F.col("samples") == 0, "unused")
        .when((F.col("config_rows") == 0) & F.col("is_listed"), "near_miss")
        .when(F.col("config_rows") == 0, "default")
        .when(F.col("disagrees"), "ambiguous")
        .when(F.col("threshold") <= 0, "always_fires")
        .when(F.col("threshold") > 100, "unreachable")
        .otherwise("ok")
    )
    return hosts.select(
        "hostname", "config_rows", "samples", "threshold", finding.alias("finding")
    )


def _drop_null_hostnames(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("hostname").isNotNull())


def _coalesce_threshold(rule: AlertRule) -> Column:
    return F.coalesce("threshold", F.lit(rule.null_threshold))


def _edits_as_changes(edits: DataFrame, rule: AlertRule) -> DataFrame:
    """Convert edits to change records, where a null threshold is a tombstone for a deleted host."""
    threshold = F.when(~F.col("is_delete").eqNullSafe(True), _coalesce_threshold(rule))
    return _drop_null_hostnames(edits).select(
        "hostname", "edited_at", "edit_id", threshold.alias("threshold")
    )


def _table_as_changes(thresholds: DataFrame, rule: AlertRule) -> DataFrame:
    """Convert the base table to change records with null timestamps, which sort before every edit."""
    return resolve_thresholds(thresholds, rule).select(
        "hostname",
        F.lit(None).cast("timestamp_ntz").alias("edited_at"),
        F.lit(None).cast("long").alias("edit_id"),
        "threshold",
    )


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    latest_change = F.max(F.struct("edited_at", "edit_id", "threshold"))
    return (
        changes.groupBy("hostname")
        .agg(latest_change.alias("last"))
        .select("hostname", "last.*")
    )


def _drop_deleted_hosts(latest_changes: DataFrame) -> DataFrame:
    active_hosts = latest_changes.filter(F.col("threshold").isNotNull())
    return active_hosts.select(
        "hostname", "threshold", F.col("edit_id").alias("last_edit_id")
    )
