"""DuckDB SQL equivalents of the ``loading`` jobs."""


def _parse_cell_sql(column: str, sql_type: str, pattern: str = "-?[0-9]+") -> str:
    return f"if(regexp_full_match(cells.{column}, '{pattern}'), try_cast(cells.{column} AS {sql_type}), NULL)"


VALIDATED_LINES_CTES = f"""
lines AS (
    SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS line,
           line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header
    FROM sales_text
),
headers AS (
    SELECT file_name, string_split(regexp_replace(line, '^' || chr(65279), ''), '|') AS names,
           list_sort([name FOR name IN names IF name IN ('Loc', 'Sku', 'Fecha', 'Uni')])
               = ['Fecha', 'Loc', 'Sku', 'Uni'] AS header_ok
    FROM lines WHERE is_header
),
split AS (
    SELECT *, string_split(line, '|') AS fields,
           {{'Loc': fields[list_position(names, 'Loc')], 'Sku': fields[list_position(names, 'Sku')],
             'Fecha': fields[list_position(names, 'Fecha')], 'Uni': fields[list_position(names, 'Uni')]}} AS cells
    FROM lines JOIN headers USING (file_name) WHERE NOT is_header AND line <> ''
),
parsed AS (
    SELECT file_name, line_no, {_parse_cell_sql("Loc", "BIGINT")} AS store_id, {_parse_cell_sql("Sku", "BIGINT")} AS sku_id,
           if(cells.Fecha LIKE '0000%', NULL, {_parse_cell_sql("Fecha", "DATE", "[0-9]{4}-[0-9]{2}-[0-9]{2}")}) AS sale_date,
           {_parse_cell_sql("Uni", "INTEGER")} AS units,
           CASE WHEN NOT header_ok THEN 'bad_header' WHEN len(fields) <> len(names) THEN 'field_count'
                WHEN (cells.Loc <> '' AND store_id IS NULL) OR (cells.Sku <> '' AND sku_id IS NULL)
                  OR (cells.Fecha <> '' AND sale_date IS NULL) OR (cells.Uni <> '' AND units IS NULL) THEN 'bad_value'
           END AS reject_reason
    FROM split
),
judged AS (
    FROM parsed WHERE reject_reason IS NULL
    UNION ALL BY NAME SELECT file_name, line_no, reject_reason FROM parsed WHERE reject_reason IS NOT NULL
)"""

INGEST_SALES_TEXT = f"WITH {VALIDATED_LINES_CTES} FROM judged"

LOAD_SALES_FILES_STRICT = f"""
WITH {VALIDATED_LINES_CTES}
SELECT file_name, header_ok, count(line_no) AS data_lines, count(reject_reason) AS bad_lines,
       min(line_no) FILTER (reject_reason IS NOT NULL) AS first_bad_line, header_ok AND bad_lines = 0 AS loaded,
       if(loaded, coalesce(sum(units), 0), 0)::BIGINT AS loaded_units
FROM headers LEFT JOIN judged USING (file_name) GROUP BY file_name, header_ok"""


def _sheet_key_summary_sql(table: str, key_cols: str, value_cols: str) -> str:
    non_null_keys_sql = (
        f"FROM {table} WHERE list_count([{key_cols}]) = len([{key_cols}])"
    )
    return f"""
SELECT sheet, source_rows, source_rows - keyed_rows AS null_key_rows, kept_rows,
       keyed_rows - kept_rows AS superseded_rows,
       conflicting_keys
FROM (
    SELECT '{table}' AS sheet, (SELECT count(*) FROM {table}) AS source_rows, count(*) AS keyed_rows,
           count(DISTINCT [{key_cols}]) AS kept_rows,
           (SELECT count(*) FROM (SELECT 1 {non_null_keys_sql} GROUP BY {key_cols} HAVING count(DISTINCT row({value_cols})) > 1))
           AS conflicting_keys
    {non_null_keys_sql}
)
"""


LOAD_CATALOGS = "UNION ALL".join(
    [
        _sheet_key_summary_sql(
            "sku_catalog", "sku_id", "price, cost, shelf_life_days, pack_size"
        ),
        _sheet_key_summary_sql("store_catalog", "store_id", "region, market"),
        _sheet_key_summary_sql(
            "opening_inventory", "store_id, sku_id", "opening_units"
        ),
    ]
)
