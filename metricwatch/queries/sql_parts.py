"""SQL fragments shared by the DuckDB reference queries.

They express each rule as directly as possible, using plain windows and joins with no skew handling.
"""

from metricwatch.schemas import SAMPLE_FIELDS

SERIES_WINDOW = "WINDOW series AS (PARTITION BY oracle_sid, hostname ORDER BY seq)"

PARSED_VALUE = r"try_cast(regexp_extract(metric_value, '^[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*$', 1) AS INT)"

VALID_TIME = """
    CASE WHEN regexp_full_match(metric_tm, '[0-9]{8}([01][0-9]|2[0-3])[0-5][0-9]') AND metric_tm NOT LIKE '0000%'
         THEN try_strptime(metric_tm, '%Y%m%d%H%M') END"""

THRESHOLDS = """
thresholds AS (
    SELECT hostname, coalesce(threshold, 0) AS threshold FROM host_threshold WHERE hostname IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hostname ORDER BY version DESC, coalesce(threshold, 0) DESC) = 1)"""

CPU = f"""
cpu AS (
    SELECT * FROM (SELECT *, {PARSED_VALUE} AS reading FROM metric_samples)
    WHERE hostname IS NOT NULL AND metric_type = 'cpu_usage' AND reading BETWEEN 0 AND 100)"""

_KINDS = ", ".join(
    f"coalesce(json_type(document, '$.{name}'), 'MISSING')" for name in SAMPLE_FIELDS
)
_FIELDS = ", ".join(
    f"CASE WHEN defect IS NULL THEN document ->> '$.{name}' END AS {name}"
    for name in SAMPLE_FIELDS
)

# DuckDB's JSON parser accepts trailing commas, NaN and Infinity, so reject them outside string literals.
DECODED = rf"""
documents AS (
    SELECT *, CASE WHEN json_valid(payload) AND NOT regexp_matches(
        regexp_replace(payload, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}}]|nan|inf') THEN payload END AS document
    FROM os_messages),
checked AS (
    SELECT *, CASE
        WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\r\n]*') THEN 'empty'
        WHEN document IS NULL THEN 'not_json'
        WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
        WHEN list_contains([{_KINDS}], 'MISSING') THEN 'missing_field'
        WHEN list_has_any([{_KINDS}], ['OBJECT', 'ARRAY', 'BOOLEAN']) THEN 'bad_field_type' END AS defect
    FROM documents),
decoded AS (SELECT *, {_FIELDS} FROM checked)"""

REPLACED = f"""{DECODED},
replaced AS (
    SELECT seq, proc_ts, oracle_sid, hostname, metric_type, metric_value, metric_tm FROM decoded WHERE defect IS NULL
    UNION ALL
    SELECT seq, proc_ts, 'fallback', 'xxxx-mon', 'cpu_usage', '10', '201701010000'
    FROM decoded WHERE defect IS NOT NULL)"""


def is_night(clock: str = "proc_ts") -> str:
    """Build a predicate that is true when the ``clock`` timestamp is at or after 20:00 or before 07:00."""
    return f"(hour({clock}) >= 20 OR hour({clock}) < 7)"


def alert_json(value_expr: str) -> str:
    """Build the alert JSON expression with ``value_expr`` as its ``SAMPLE_VALUE``."""
    return f"""json_object(
        'ORACLE_SID', oracle_sid, 'HOSTNAME', hostname, 'SAMPLE_TYPE', 'Os_Cpu', 'SAMPLE_VALUE', {value_expr},
        'EXT_COL1', '------', 'EXT_COL2', '------', 'SAMPLE_TM', metric_tm)::VARCHAR"""


def with_thresholds(samples: str) -> str:
    """Build a subquery that joins samples to their host's threshold. Requires the ``THRESHOLDS`` CTE."""
    return f"""(
    SELECT s.*, coalesce(t.threshold, 85) AS threshold FROM {samples} s LEFT JOIN thresholds t USING (hostname))"""


def judged(samples: str, window: str = SERIES_WINDOW, clock: str = "proc_ts") -> str:
    """Build a subquery that adds ``reading``, ``alert_limit`` and ``alerting`` to samples with a threshold."""
    return f"""(
    SELECT *, coalesce(reading >= alert_limit AND lag(reading, 1) OVER series >= alert_limit
                       AND lag(reading, 2) OVER series >= alert_limit, false) AS alerting
    FROM (SELECT *, coalesce({PARSED_VALUE}, 120) AS reading, threshold::BIGINT + {is_night(clock)}::INT AS alert_limit
          FROM {samples})
    {window})"""


def edited_thresholds(condition: str = "true") -> str:
    """Build a subquery that applies the threshold edits matching ``condition``. Requires the ``THRESHOLDS`` CTE."""
    return f"""(
    SELECT hostname, CASE WHEN e.edit_id IS NULL THEN t.threshold ELSE coalesce(e.threshold, 0) END AS threshold,
           e.edit_id AS last_edit_id
    FROM thresholds t FULL JOIN (
        SELECT * FROM threshold_edits WHERE hostname IS NOT NULL AND {condition}
        QUALIFY row_number() OVER (PARTITION BY hostname ORDER BY edited_at DESC, edit_id DESC) = 1) e USING (hostname)
    WHERE e.is_delete IS NOT TRUE)"""


EVALUATED = f"{THRESHOLDS}, judged AS {judged(with_thresholds('metric_samples'))}"
