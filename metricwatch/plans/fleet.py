"""Fleet-level cardinality estimates and host grouping."""

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.operators.columns import key_hash
from metricwatch.operators.components import connected_components
from metricwatch.operators.lookup import lookup_join
from metricwatch.plans.alert_reports import hourly_host_status
from metricwatch.rule import DEFAULT_RULE, AlertRule
from metricwatch.schemas import SERIES_KEY
from metricwatch.session import shuffle_partitions
from metricwatch.sources.scratch import materialize

# 2 ** 15 registers give a standard error of about 0.6%.
_SKETCH_BITS = 15
_SKETCH_SHARDS = 64

# Additive smoothing: hosts added to every hour's count, so that a group's own size does not weaken its significance.
_PRIOR_ALERTING_HOSTS = 20

# An occasion with this multiple of the average host count is fleet-wide and is no evidence that two hosts are related.
_FLEET_WIDE_FACTOR = 4

# Approximate hosts per tile when self-joining an occasion's hosts. Each pair of tiles can run in a separate task.
_TILE_HOSTS = 512

# Number of 64-bit words in a history bitmask, with one bit per hour. Later hours wrap around.
_MASK_WORDS = 4

# Prevents floating-point error from pruning a pair that is exactly at the threshold.
_LOG_TOLERANCE = 1e-6


def active_series(samples: DataFrame) -> DataFrame:
    """Return daily sample counts with approximate distinct counts of hosts, series and cumulative series.

    Frames never expire, so the cumulative count is the number of keys in the alert stream's state.
    """
    host_hash = F.when(F.col("hostname").isNotNull(), key_hash(["hostname"]))
    # Merge sketches in two stages so that no single task receives a sketch from every scan task.
    sharded = samples.withColumn(
        "shard", F.pmod(F.spark_partition_id(), F.lit(_SKETCH_SHARDS))
    )
    shard_sketches = sharded.groupBy(
        F.to_date("proc_ts").alias("proc_date"), "shard"
    ).agg(
        F.count("*").alias("samples"),
        F.hll_sketch_agg(host_hash, _SKETCH_BITS).alias("hosts"),
        F.hll_sketch_agg(key_hash(SERIES_KEY), _SKETCH_BITS).alias("series"),
    )
    sketch_unions = [F.hll_union_agg(name).alias(name) for name in ("hosts", "series")]
    daily_sketches = shard_sketches.groupBy("proc_date").agg(
        F.sum("samples").alias("samples"), *sketch_unions
    )
    # The unpartitioned window is safe: it processes only one fixed-size sketch per day.
    cumulative_sketch = F.hll_union_agg("series").over(Window.orderBy("proc_date"))
    return daily_sketches.select(
        "proc_date",
        "samples",
        F.hll_sketch_estimate("hosts").alias("active_hosts"),
        F.hll_sketch_estimate("series").alias("active_series"),
        F.hll_sketch_estimate(cumulative_sketch).alias("series_so_far"),
    )


def failover_groups(samples: DataFrame, min_samples: int = 3) -> DataFrame:
    """Group hosts connected by shared database instances, directly or transitively.

    A host must send at least ``min_samples`` samples for an instance, so isolated samples create no edges.
    """
    series_counts = materialize(
        samples.filter(F.col("hostname").isNotNull()).groupBy(*SERIES_KEY).count()
    )
    host_instances = series_counts.filter(
        (F.col("count") >= min_samples) & (F.col("oracle_sid") != "")
    )
    # Linking each host to its instance's first host yields the same connected components as linking all pairs.
    first_hosts = host_instances.groupBy("oracle_sid").agg(
        F.min("hostname").alias("first_host")
    )
    edges = lookup_join(
        host_instances, first_hosts, ["oracle_sid"], spread_by=["hostname"]
    )
    return _group_hosts(series_counts, edges.select("hostname", "first_host"))


def co_alerting_host_groups(
    samples: DataFrame,
    thresholds: DataFrame,
    rule: AlertRule = DEFAULT_RULE,
    max_false_links: float = 0.01,
) -> DataFrame:
    """Group hosts that repeatedly alert together. Every other alerting host forms a singleton group.

    A ``spell`` is a host's run of consecutive reported hours with alerts. Its ``occasion`` is its peak hour,
    when the most hosts were alerting, which aligns spells that start at slightly different times around one
    event. Fleet-wide occasions are excluded.

    Two hosts are linked if their full histories overlap so much that the expected number of such matches per
    host by chance is below ``max_false_links``. The test thus gets stricter as the fleet grows, keeping false links
    too rare to chain into large groups. The groups are connected components, identical to those from an all-pairs
    comparison. The search is quadratic in the number of hosts per occasion and is distributed across tasks.
    """
    hourly_status = materialize(hourly_host_status(samples, thresholds, rule))
    occasions = materialize(alert_occasions(hourly_status))
    num_hosts, num_spells = occasions.agg(
        F.count_distinct("hostname"), F.count("*")
    ).first()
    num_hours = hourly_status.select("hour_start").distinct().count()
    share = (F.count("*") + _PRIOR_ALERTING_HOSTS) / (
        num_spells + _PRIOR_ALERTING_HOSTS * num_hours
    )
    shares = materialize(occasions.groupBy("occasion").agg(share.alias("share")))
    histories = materialize(
        lookup_join(occasions, shares, ["occasion"], spread_by=["hostname"])
        .filter(F.col("share") * num_hours < _FLEET_WIDE_FACTOR)
        .groupBy("hostname")
        .agg(
            F.sort_array(F.collect_list(F.struct("occasion", "share"))).alias("history")
        )
    )
    log_threshold = (
        math.log(max_false_links / num_hosts) + _LOG_TOLERANCE
        if num_hosts and max_false_links > 0
        else -math.inf
    )
    candidates = _candidate_pairs(histories, log_threshold)
    pairs = candidates.join(histories, "hostname").join(
        histories.toDF("other", "others"), "other"
    )
    edges = pairs.filter(
        _overlap_probability_bound(F.col("history"), F.col("others")) * num_hosts
        < max_false_links
    )
    return _group_hosts(occasions, edges.select("hostname", "other"))


def alert_occasions(hourly_status: DataFrame) -> DataFrame:
    """Return the earliest hour with the most alerting hosts for each host and spell in ``hourly_host_status``."""
    # Window partitions stay small: one row per host and hour, regardless of sample volume.
    spell_id = F.count_if(~F.col("alerting")).over(
        Window.partitionBy("hostname").orderBy("hour_start")
    )
    host_counts = materialize(
        hourly_status.filter("alerting")
        .groupBy("hour_start")
        .agg(F.count("*").alias("crowd"))
    )
    return (
        lookup_join(
            hourly_status.withColumn("spell", spell_id).filter("alerting"),
            host_counts,
            ["hour_start"],
            spread_by=["hostname"],
        )
        .groupBy("hostname", "spell")
        .agg(
            F.min_by("hour_start", F.struct(-F.col("crowd"), "hour_start")).alias(
                "occasion"
            )
        )
        .drop("spell")
    )


def _candidate_pairs(histories: DataFrame, log_threshold: float) -> DataFrame:
    """Return host pairs that share an occasion and whose log ``_overlap_probability_bound`` may be below ``log_threshold``.

    Uses prefix filtering (Chaudhuri et al., 2006): a qualifying pair joins on its rarest shared occasion.
    Bitmasks then give an upper bound on the overlap, and so a lower bound on its probability, to prune pairs early.
    """
    by_rarity = F.sort_array(
        F.transform(
            "history", lambda spell: F.struct(spell["share"], spell["occasion"])
        )
    )
    ranked = histories.select(
        "hostname",
        by_rarity.alias("history"),
        _build_bitmask(F.col("history.occasion")).alias("mask"),
    )
    bit_collisions = F.size("history") - _count_shared_bits(
        F.col("mask"), F.col("mask")
    )
    signature = F.struct(
        "hostname",
        "mask",
        bit_collisions.alias("wrapped"),
        _partial_log_probabilities(F.col("history")).alias("halves"),
    )
    prefixes = materialize(
        ranked.select(
            signature.alias("one"),
            _filter_prefix(F.col("history"), log_threshold).alias("prefix"),
        )
    )
    prefix_index = prefixes.select(
        "one.hostname", "one", F.explode("prefix.occasion").alias("occasion")
    )
    tile_counts = materialize(
        prefix_index.groupBy("occasion").agg(
            F.ceil(F.count("*") / _TILE_HOSTS).alias("tiles")
        )
    )
    prefix_index = lookup_join(
        prefix_index, tile_counts, ["occasion"], spread_by=["hostname"]
    )

    host_tile = F.pmod(F.xxhash64("hostname"), "tiles")
    all_tiles = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    join_keys = ["occasion", "row", "column"]
    num_partitions = shuffle_partitions(histories.sparkSession)
    left_hosts = (
        prefix_index.select("occasion", host_tile, all_tiles, "one")
        .toDF(*join_keys, "one")
        .repartition(num_partitions, *join_keys)
    )
    right_hosts = (
        prefix_index.select("occasion", all_tiles, host_tile, "one")
        .toDF(*join_keys, "two")
        .repartition(num_partitions, *join_keys)
    )
    left, right = F.col("one"), F.col("two")
    max_overlap = _count_shared_bits(left["mask"], right["mask"]) + F.least(
        left["wrapped"], right["wrapped"]
    )
    min_log_probability = F.get(left["halves"], max_overlap - 1) + F.get(
        right["halves"], max_overlap - 1
    )
    return (
        left_hosts.join(right_hosts.hint("merge"), join_keys)
        .filter(
            (min_log_probability < log_threshold)
            & (left["hostname"] < right["hostname"])
        )
        .select("one.hostname", right["hostname"].alias("other"))
        .distinct()
    )


def _filter_prefix(history: Column, log_threshold: float) -> Column:
    """Keep occasions that could be the rarest in a significant overlap. ``history`` must be sorted rarest first."""

    def is_in_prefix(_: Column, index: Column) -> Column:
        shares = F.slice(history["share"], index + 1, F.size(history))
        return (
            F.element_at(_min_log_probabilities(F.size(history), shares), -1)
            < log_threshold
        )

    return F.filter(history, is_in_prefix)


def _partial_log_probabilities(history: Column) -> Column:
    """Compute one host's terms in the lower bound on a pair's log probability, using each share's square root."""
    return _min_log_probabilities(
        F.size(history), F.transform(history["share"], lambda share: F.sqrt(share))
    )


def _min_log_probabilities(num_spells: Column, shares: Column) -> Column:
    """Return the running minimum of ``log(C(num_spells, k) * prod(shares[:k]))`` for each ``k`` from 1."""

    def accumulate(acc: Column, term: Column) -> Column:
        total = acc["total"] + term
        running_minima = F.array_append(
            acc["least"], F.least(total, F.try_element_at(acc["least"], F.lit(-1)))
        )
        return F.struct(total.alias("total"), running_minima.alias("least"))

    terms = F.transform(
        shares, lambda share, index: F.log((num_spells - index) / (index + 1) * share)
    )
    initial = F.struct(
        F.lit(0.0).alias("total"), F.array().cast("array<double>").alias("least")
    )
    return F.aggregate(terms, initial, accumulate)["least"]


def _build_bitmask(occasions: Column) -> Column:
    def to_bit_index(occasion: Column) -> Column:
        return F.pmod(
            24 * F.unix_date(F.to_date(occasion)) + F.hour(occasion), 64 * _MASK_WORDS
        )

    def set_bit(word: Column, bit: Column) -> Column:
        return word.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit % 64)
        )

    def build_word(word_index: int) -> Column:
        word_bits = F.filter(
            F.transform(occasions, to_bit_index),
            lambda bit: F.shiftright(bit, 6) == word_index,
        )
        return F.aggregate(word_bits, F.lit(0).cast("long"), set_bit)

    return F.array(*map(build_word, range(_MASK_WORDS)))


def _count_shared_bits(left_mask: Column, right_mask: Column) -> Column:
    return reduce(
        add,
        [
            F.bit_count(left_mask[index].bitwiseAND(right_mask[index]))
            for index in range(_MASK_WORDS)
        ],
    )


def _overlap_probability_bound(left_history: Column, right_history: Column) -> Column:
    """Bound the probability that two independent hosts with these spell counts share this many occasions.

    For ``a`` and ``b`` out of ``n`` equally likely occasions, of which ``k`` are shared, the bound is
    ``C(a, k) * C(b, k) / C(n, k)``. For each shared occasion, ``n`` is replaced by ``1 / share``.
    """

    def log_factor(shared: Column, index: Column) -> Column:
        binomial_factor = (
            (F.size(left_history) - index)
            / (index + 1)
            * (F.size(right_history) - index)
        )
        return F.log(
            binomial_factor / F.greatest(1 / shared["share"] - index, F.lit(1.0))
        )

    return F.exp(
        F.aggregate(
            F.transform(F.array_intersect(left_history, right_history), log_factor),
            F.lit(0.0),
            add,
        )
    )


def _group_hosts(hosts: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each host to its connected component in ``edges``, identified by the component's minimum hostname."""
    members = connected_components(edges).toDF("hostname", "group_host")
    group_sizes = members.groupBy("group_host").agg(
        (F.count("*") + 1).alias("group_size")
    )
    grouped = lookup_join(
        members, group_sizes, ["group_host"], spread_by=["hostname"]
    ).unionByName(group_sizes.withColumn("hostname", F.col("group_host")))
    return (
        hosts.select("hostname")
        .distinct()
        .join(grouped, "hostname", "left")
        .select(
            "hostname",
            F.coalesce("group_host", "hostname").alias("group_host"),
            "group_size",
        )
        .fillna({"group_size": 1})
    )
