"""DuckDB reference queries for the models that have an exact solution."""

from sensorlake.queries.common_sql import (
    HAS_VALID_POSITION,
    LOADS,
    PM25,
    STATION_LEVELS,
    USABLE,
    distance,
    has_variation,
)

CLIPPED_BASELINES = f"""
WITH RECURSIVE {USABLE}, steps AS (
  SELECT sensor_id, 0 AS step, list(measurement_value) AS kept FROM usable GROUP BY sensor_id
  UNION ALL
  SELECT sensor_id, step + 1, normal FROM (
    SELECT *, list_filter(kept, lambda v: abs(v - centre) <= 3 * spread) AS normal
    FROM (SELECT *, list_avg(kept) AS centre, list_stddev_samp(kept) AS spread FROM steps
          WHERE list_min(kept) < list_max(kept))
  ) WHERE len(normal) < len(kept)
)
SELECT sensor_id, max(len(kept)) AS readings, min(len(kept)) AS kept, max(step) AS rounds,
  arg_max(list_avg(kept), step) AS baseline_mean, arg_max(list_max(kept), step) AS baseline_max
FROM steps GROUP BY sensor_id
"""

LOW_COST_CALIBRATION = f"""
WITH {PM25}, placed AS (
  FROM sensors JOIN stations USING (location_id) WHERE pollutant = 'pm25' AND {HAS_VALID_POSITION}
), pairs AS (
  SELECT a.sensor_id,
    first(b.sensor_id ORDER BY {distance("a", "b")}, b.sensor_id) AS reference_sensor_id
  FROM placed a JOIN placed b ON {distance("a", "b")} <= 1000
  WHERE NOT a.is_monitor AND b.is_monitor GROUP BY 1
), levels AS (
  SELECT sensor_id, hour_start, avg(measurement_value) AS level FROM pm25 GROUP BY ALL
), hours AS (
  SELECT pairs.*, a.level AS x, b.level AS y FROM pairs JOIN levels a USING (sensor_id)
  JOIN levels b ON b.sensor_id = reference_sensor_id AND b.hour_start = a.hour_start
), fits AS (
  SELECT sensor_id, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope FROM hours
  GROUP BY 1 HAVING count(*) >= 24 AND {has_variation("x")}
)
SELECT sensor_id, reference_sensor_id, count(*) AS hour_count, intercept, slope,
  sqrt(avg(pow(y - x, 2))) AS rmse_before,
  sqrt(avg(pow(y - intercept - slope * x, 2))) AS rmse_after
FROM hours JOIN fits USING (sensor_id) GROUP BY ALL
"""

CALIBRATED_LEVELS = f"""
WITH {PM25}, fits AS ({LOW_COST_CALIBRATION})
SELECT sensor_id, hour_start, avg(measurement_value) AS pm25_raw,
  greatest(avg(intercept + slope * measurement_value), 0) AS pm25_calibrated,
  rmse_after AS typical_error, slope >= 0.1 AS follows_monitor
FROM pm25 JOIN fits USING (sensor_id) GROUP BY ALL
"""

# Each coefficient is the slope against its predictor, residualised on the other (Frisch-Waugh-Lovell).
TRANSIT_EFFECT = f"""
WITH {LOADS}, {STATION_LEVELS}, hours AS (
  SELECT l.location_id, riders, now.level, earlier.level AS earlier
  FROM loads l JOIN station_levels now USING (location_id, hour_start)
  JOIN station_levels earlier
    ON earlier.location_id = l.location_id AND earlier.hour_start = l.hour_start - INTERVAL 1 HOUR
), leftovers AS (
  SELECT *, riders - earlier * regr_slope(riders, earlier) OVER station AS riders_alone,
    earlier - riders * regr_slope(earlier, riders) OVER station AS earlier_alone
  FROM hours WINDOW station AS (PARTITION BY location_id)
), fits AS (
  SELECT location_id, regr_slope(level, riders_alone) AS per_boarding,
    regr_slope(level, earlier_alone) AS carry_over,
    avg(level) - per_boarding * avg(riders) - carry_over * avg(earlier) AS intercept
  FROM leftovers GROUP BY 1
  HAVING count(*) >= 48 AND {has_variation("riders")} AND {has_variation("earlier")}
    AND 1 - pow(corr(riders, earlier), 2) > 1e-12
)
SELECT location_id, count(*) AS hour_count, intercept, per_boarding, carry_over,
  sqrt(avg(pow(level - intercept - per_boarding * riders - carry_over * earlier, 2))) AS rmse
FROM hours JOIN fits USING (location_id) GROUP BY ALL
"""
