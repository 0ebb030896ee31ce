"""DuckDB SQL fragments shared by the queries' ``*_SQL`` statements."""

OCCURRED_AT = """
    CASE WHEN regexp_full_match(occurred_text, '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2])(:[0-5][0-9]){2} [AP]M')
          AND occurred_text[7:10] <> '0000'
         THEN try_strptime(occurred_text, '%m/%d/%Y %I:%M:%S %p') END"""

ARRESTS = "count(*) FILTER (WHERE arrest)"

ARREST_RATE = f"({ARRESTS}) / nullif(count(arrest), 0)"

TIMED_INCIDENTS = f"(SELECT *, {OCCURRED_AT} AS occurred_at FROM incidents)"

DISTINCT_INCIDENTS = "(SELECT DISTINCT * FROM incidents)"

IS_USABLE = """
    occurred_at IS NOT NULL AND district IS NOT NULL AND primary_type IS NOT NULL
    AND domestic IS NOT NULL AND arrest IS NOT NULL"""

USABLE_INCIDENTS = f"(SELECT * FROM {TIMED_INCIDENTS} WHERE {IS_USABLE})"

NEW_REPORTS = f"""
    (SELECT DISTINCT *, {OCCURRED_AT} AS occurred_at FROM incident_changes WHERE change_kind = 'insert')"""

LATEST_CHANGES = """
    (SELECT * FROM incident_changes
     QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY change_id DESC) = 1)"""

VALID_SCORES = "(SELECT DISTINCT * FROM prediction_log WHERE label IN (0, 1) AND score BETWEEN 0 AND 1)"

CONFUSION_COUNTS = """
    count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
    count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp"""

# Parse each CSV line into a list of unquoted fields.
SPLIT_LINES = """
    (SELECT *, list_transform(
                   regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1),
                   lambda field: if(starts_with(field, '"'),
                                    replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'),
                                    field)) AS fields
     FROM incident_csv)"""

RECORD_LINES = f"(SELECT * FROM {SPLIT_LINES} WHERE line_text <> '' AND NOT starts_with(line_text, 'ID,'))"


def whole(expr: str, sql_type: str) -> str:
    """Build SQL that casts a string expression to the given integer type, yielding null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS {sql_type}) END"


def flag(expr: str) -> str:
    """Build SQL that casts a string expression to a boolean, yielding null if invalid."""
    return f"CASE lower({expr}) WHEN 'true' THEN true WHEN 'false' THEN false END"


def roc_auc_sql(relation: str, group_by: str) -> str:
    """Build SQL that computes ``positives``, ``negatives`` and ``auc`` per group using the rank-sum formula."""
    return f"""
    (SELECT {group_by}, count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives,
            (sum(mid_rank) FILTER (WHERE label = 1) - positives * (positives + 1) / 2)
                / nullif(positives * negatives, 0) AS auc
     FROM (SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score)
                     + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS mid_rank
           FROM {relation})
     GROUP BY {group_by})"""


EXPORT_RECORDS = f"""
    (SELECT *, {OCCURRED_AT} AS occurred_at
     FROM (SELECT line_id, file_name,
                  {whole("fields[1]", "BIGINT")} AS incident_id,
                  nullif(fields[3], '') AS occurred_text,
                  nullif(fields[6], '') AS primary_type,
                  nullif(fields[7], '') AS offense_detail,
                  nullif(fields[8], '') AS location_description,
                  {flag("fields[9]")} AS arrest,
                  {flag("fields[10]")} AS domestic,
                  {whole("fields[12]", "INT")} AS district,
                  {whole("fields[18]", "INT")} AS incident_year
           FROM {RECORD_LINES}))"""
