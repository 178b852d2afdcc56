"""Reference SQL for the jobs whose result plain SQL can state.

Each constant computes, over the raw tables registered as views under their
names (``crop_observations``, ``observation_lines``, ``scoring_requests``),
what the job of the same name returns.  The SQL is written for DuckDB; the
library's tests run both and compare.  ``u(k, s)`` is spelled out: the first
8 hex digits of ``md5('<k>:<s>')`` as an unsigned integer over 2^32.
"""

from __future__ import annotations


def _u(key: str, salt: str) -> str:
    return f"(CAST('0x' || substr(md5(CAST({key} AS VARCHAR) || ':{salt}'), 1, 8) AS BIGINT) / 4294967296.0)"


_MEASURES = ("Rainfall_mm", "Rainfall", "Temperature_Celsius", "Days_to_Harvest", "Yield_tons_per_hectare")
_FLOATING = ("Rainfall_mm", "Rainfall", "Temperature_Celsius", "Yield_tons_per_hectare")


def _usable(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT isnan({c}))" if c in _FLOATING else f"({c} IS NOT NULL)"


COLUMN_MEANS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_usable(c)}) AS n, "
    f"avg(CAST({c} AS DOUBLE)) FILTER (WHERE {_usable(c)}) AS mean FROM crop_observations"
    for c in _MEASURES
)


def _fill(c: str) -> str:
    mean = f"avg(CAST({c} AS DOUBLE)) FILTER (WHERE {_usable(c)}) OVER ()"
    if c == "Days_to_Harvest":
        mean = f"CAST(trunc({mean}) AS INTEGER)"
    return f"CASE WHEN {_usable(c)} THEN {c} ELSE coalesce({mean}, {c}) END AS {c}"


IMPUTE_MEAN = f"SELECT obs_id, {', '.join(_fill(c) for c in _MEASURES)} FROM crop_observations"

ADD_AVERAGE_RAINFALL = "SELECT obs_id, 500.0::DOUBLE AS AverageRainfall FROM crop_observations"

ADD_NUTRIENT_PLACEHOLDERS = (
    f"SELECT obs_id, 50.0 * {_u('obs_id', 'n')} AS Nitrogen, 30.0 * {_u('obs_id', 'p')} AS Phosphorus, "
    f"40.0 * {_u('obs_id', 'k')} AS Potassium FROM crop_observations"
)

ADD_CONSTANT_NUTRIENTS = (
    "SELECT obs_id, 40.0::DOUBLE AS Nitrogen, 25.0::DOUBLE AS Phosphorus, 35.0::DOUBLE AS Potassium "
    "FROM crop_observations"
)

RAINFALL_MM_TO_CM = "SELECT obs_id, Rainfall_mm, Rainfall_mm / 10.0 AS Rainfall_cm FROM crop_observations"

RAINFALL_DEVIATION = "SELECT obs_id, Rainfall, Rainfall - 500.0 AS Rainfall_Deviation FROM crop_observations"

SOIL_FERTILITY_INDEX = (
    f"SELECT obs_id, (50.0 * {_u('obs_id', 'n')} + 30.0 * {_u('obs_id', 'p')} + 40.0 * {_u('obs_id', 'k')}) / 3.0 "
    "AS Soil_Fertility_Index FROM crop_observations"
)

FAHRENHEIT_TO_CELSIUS = (
    "SELECT obs_id, Temperature_Celsius AS Temperature, (Temperature_Celsius - 32.0) * 5.0 / 9.0 AS Temperature_C "
    "FROM crop_observations"
)

TABLE_SHAPE = """
SELECT 'crop_observations' AS table_name, count(*) AS n_rows, 17 AS n_columns FROM crop_observations
UNION ALL SELECT 'observation_lines', count(*), 3 FROM observation_lines
UNION ALL SELECT 'scoring_requests', count(*), 14 FROM scoring_requests
"""

DESCRIBE_SCHEMA = """
SELECT * FROM (VALUES
 (1, 'obs_id', 'bigint', true), (2, 'farm_id', 'bigint', true), (3, 'Crop', 'string', true),
 (4, 'Region', 'string', true), (5, 'SoilType', 'string', true), (6, 'Rainfall_mm', 'double', true),
 (7, 'Rainfall', 'double', true), (8, 'Temperature_Celsius', 'double', true),
 (9, 'Fertilizer_Used', 'boolean', true), (10, 'Irrigation_Used', 'boolean', true),
 (11, 'Weather_Condition', 'string', true), (12, 'Days_to_Harvest', 'int', true), (13, 'sown_on', 'date', true),
 (14, 'harvested_at', 'timestamp', true), (15, 'recorded_at', 'timestamp', true),
 (16, 'Yield_tons_per_hectare', 'double', true), (17, 'notes', 'string', true)
) AS t(position, name, spark_type, nullable)
"""

_ALL = (
    ("obs_id", "int"), ("farm_id", "int"), ("Crop", "str"), ("Region", "str"), ("SoilType", "str"),
    ("Rainfall_mm", "float"), ("Rainfall", "float"), ("Temperature_Celsius", "float"),
    ("Fertilizer_Used", "bool"), ("Irrigation_Used", "bool"), ("Weather_Condition", "str"),
    ("Days_to_Harvest", "int"), ("sown_on", "date"), ("harvested_at", "ts"), ("recorded_at", "ts"),
    ("Yield_tons_per_hectare", "float"), ("notes", "str"),
)


def _profile(c: str, kind: str) -> str:
    nan = f"count(*) FILTER (WHERE isnan({c}))" if kind == "float" else "0"
    blank = f"count(*) FILTER (WHERE regexp_matches({c}, '^\\s*$'))" if kind == "str" else "0"
    return (
        f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
        f"{nan} AS n_nan, {blank} AS n_blank FROM crop_observations"
    )


MISSING_VALUE_PROFILE = "\nUNION ALL\n".join(_profile(c, k) for c, k in _ALL)

_PLACEHOLDERS = (
    ("AverageRainfall", "500.0"),
    ("Nitrogen", f"50.0 * {_u('obs_id', 'n')}"),
    ("Phosphorus", f"30.0 * {_u('obs_id', 'p')}"),
    ("Potassium", f"40.0 * {_u('obs_id', 'k')}"),
)

IMPUTATION_REPORT = "\nUNION ALL\n".join(
    [
        f"SELECT '{name}' AS column_name, avg({expr}) AS fill_value, 0 AS n_filled, false AS all_missing "
        "FROM crop_observations"
        for name, expr in _PLACEHOLDERS
    ]
    + [
    f"SELECT '{c}' AS column_name, "
    + (
        f"trunc(avg(CAST({c} AS DOUBLE)) FILTER (WHERE {_usable(c)}))"
        if c == "Days_to_Harvest"
        else f"avg({c}) FILTER (WHERE {_usable(c)})"
    )
    + f" AS fill_value, CASE WHEN count(*) FILTER (WHERE {_usable(c)}) = 0 THEN 0 "
    f"ELSE count(*) FILTER (WHERE NOT {_usable(c)}) END AS n_filled, "
    f"count(*) FILTER (WHERE {_usable(c)}) = 0 AS all_missing FROM crop_observations"
    for c in _MEASURES
    ]
)

SILVER_PARTITION_COUNTS = """
SELECT nullif(Crop, '') AS Crop, nullif(Region, '') AS Region, count(*) AS n_rows
FROM crop_observations GROUP BY 1, 2
"""

_DICTIONARY_LEVELS = """
WITH silver AS (
  SELECT nullif(Crop, '') AS Crop, nullif(Region, '') AS Region, SoilType FROM crop_observations
), pairs AS (
  SELECT 'Crop' AS column_name, Crop AS level FROM silver
  UNION ALL SELECT 'Region', Region FROM silver
  UNION ALL SELECT 'SoilType', SoilType FROM silver
), counted AS (
  SELECT column_name, level, count(*) AS n_rows FROM pairs GROUP BY 1, 2
), numbered AS (
  SELECT column_name, level,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, level COLLATE "binary") - 1 AS INTEGER) AS idx,
         n_rows
  FROM counted WHERE level IS NOT NULL
)
"""

CATEGORY_DICTIONARY = (
    _DICTIONARY_LEVELS
    + """
SELECT column_name, level, idx, n_rows FROM numbered
UNION ALL
SELECT c.column_name, NULL, CAST((SELECT count(*) FROM numbered n WHERE n.column_name = c.column_name) AS INTEGER),
       coalesce((SELECT n_rows FROM counted k WHERE k.column_name = c.column_name AND k.level IS NULL), 0)
FROM (VALUES ('Crop'), ('Region'), ('SoilType')) AS c(column_name)
"""
)

UNSEEN_CATEGORIES_IN_REQUESTS = (
    _DICTIONARY_LEVELS
    + """
, asked AS (
  SELECT 'Crop' AS column_name, Crop AS value FROM scoring_requests
  UNION ALL SELECT 'Region', Region FROM scoring_requests
  UNION ALL SELECT 'SoilType', SoilType FROM scoring_requests
)
SELECT a.column_name, a.value, count(*) AS n_requests
FROM asked a
WHERE a.value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM numbered n WHERE n.column_name = a.column_name AND n.level = a.value)
GROUP BY 1, 2
"""
)

HOLDOUT_SPLIT = f"SELECT obs_id, {_u('obs_id', 'split42')} >= 0.8 AS is_test FROM crop_observations"

SCHEMA_CHECK = """
SELECT * FROM (VALUES
 ('Crop', true, true, 'string', true), ('Region', true, true, 'string', true),
 ('SoilType', false, true, 'string', true), ('Rainfall_mm', false, true, 'double', true),
 ('Rainfall', false, true, 'double', true), ('Temperature_Celsius', false, true, 'double', true),
 ('Yield_tons_per_hectare', true, true, 'double', true)
) AS t(column_name, required, present, spark_type, ok)
"""

SKIPPED_STEPS_REPORT = """
SELECT * FROM (VALUES
 ('Rainfall_cm', true, ''), ('Temperature_C', true, ''), ('Rainfall_Deviation', true, ''),
 ('Soil_Fertility_Index', true, ''), ('Crop', true, ''), ('Region', true, ''), ('SoilType', true, '')
) AS t(step, applied, missing)
"""

PRESENT_COLUMNS = """
SELECT * FROM (VALUES
 (1, 'Crop', 'categorical'), (2, 'Region', 'categorical'), (3, 'SoilType', 'categorical'),
 (4, 'Rainfall_cm', 'numeric'), (5, 'Temperature_C', 'numeric'), (6, 'Rainfall_Deviation', 'numeric'),
 (7, 'Soil_Fertility_Index', 'numeric')
) AS t(position, name, kind)
"""

NUMERIC_COLUMNS = """
SELECT * FROM (VALUES
 (1, 'obs_id', 'bigint', false), (2, 'farm_id', 'bigint', false), (6, 'Rainfall_mm', 'double', true),
 (7, 'Rainfall', 'double', true), (8, 'Temperature_Celsius', 'double', true), (12, 'Days_to_Harvest', 'int', true),
 (16, 'Yield_tons_per_hectare', 'double', true), (18, 'AverageRainfall', 'double', true),
 (19, 'Nitrogen', 'double', true), (20, 'Phosphorus', 'double', true), (21, 'Potassium', 'double', true)
) AS t(position, name, spark_type, imputed)
"""


def _drift_side(table: str, c: str, side: str) -> str:
    usable = f"CAST({c} AS DOUBLE)"
    ok = f"{c} IS NOT NULL AND NOT isnan({usable})"
    return (
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {ok}) AS n_{side}, "
        f"avg({usable}) FILTER (WHERE {ok}) AS mean_{side}, stddev_samp({usable}) FILTER (WHERE {ok}) AS std_{side} "
        f"FROM {table}"
    )


_DRIFT = ("Rainfall_mm", "Rainfall", "Temperature_Celsius", "Days_to_Harvest")

REQUEST_DRIFT = f"""
WITH t AS ({' UNION ALL '.join(_drift_side('crop_observations', c, 'train') for c in _DRIFT)}),
     r AS ({' UNION ALL '.join(_drift_side('scoring_requests', c, 'requests') for c in _DRIFT)})
SELECT t.column_name, n_train, mean_train, std_train, n_requests, mean_requests, std_requests,
       CASE WHEN std_train > 0 THEN (mean_requests - mean_train) / std_train END AS shift
FROM t JOIN r USING (column_name)
"""


def _filled(c: str) -> str:
    return f"(CASE WHEN {_usable(c)} THEN {c} ELSE coalesce(avg({c}) FILTER (WHERE {_usable(c)}) OVER (), {c}) END)"


TRAINING_TABLE = f"""
SELECT obs_id, nullif(Crop, '') AS Crop, nullif(Region, '') AS Region, SoilType,
       {_filled('Rainfall_mm')} / 10.0 AS Rainfall_cm,
       {_filled('Temperature_Celsius')} AS Temperature_C,
       {_filled('Rainfall')} - 500.0 AS Rainfall_Deviation,
       (50.0 * {_u('obs_id', 'n')} + 30.0 * {_u('obs_id', 'p')} + 40.0 * {_u('obs_id', 'k')}) / 3.0 AS Soil_Fertility_Index,
       {_filled('Yield_tons_per_hectare')} AS label
FROM crop_observations
"""


def _index(c: str, value: str) -> str:
    return (
        f"CAST(coalesce((SELECT idx FROM numbered n WHERE n.column_name = '{c}' AND n.level = {value}), "
        f"(SELECT count(*) FROM numbered n WHERE n.column_name = '{c}')) AS DOUBLE) AS {c}_idx"
    )


INDEX_CATEGORIES = (
    _DICTIONARY_LEVELS
    + f"""
SELECT obs_id, {_index('Crop', "nullif(o.Crop, '')")}, {_index('Region', "nullif(o.Region, '')")},
       {_index('SoilType', 'o.SoilType')}
FROM crop_observations o
"""
)
