"""DuckDB reference queries for the pollution reports."""

from sensorlake.queries.common_sql import MEASURED, distance, filter_valid_positions
from sensorlake.queries.jobs_sql import DAILY_STATION_SUMMARY

_POLLUTANT_MEAN_COLUMNS = ", ".join(
    f"avg(measurement_value) FILTER (pollutant = '{code}') AS {code}"
    for code in ("pm25", "pm10", "no2", "o3", "so2", "co")
)

POLLUTION_EPISODES = f"""
WITH islands AS (
  SELECT *, reading_date
    - (row_number() OVER (PARTITION BY location_id, pollutant ORDER BY reading_date))::INT AS island
  FROM ({DAILY_STATION_SUMMARY}) WHERE above_limit
)
SELECT location_id, pollutant, min(reading_date) AS first_date, max(reading_date) AS last_date,
  count(*)::INT AS day_count, max(mean_value) AS peak_mean
FROM islands GROUP BY location_id, pollutant, island
"""

WORST_STATIONS_PER_DAY = f"""
SELECT pollutant, reading_date,
  (row_number() OVER (
    PARTITION BY pollutant, reading_date ORDER BY round(mean_value, 6) DESC, location_id
  ))::INT AS seq_no,
  location_id, station_name, mean_value
FROM ({DAILY_STATION_SUMMARY}) LEFT JOIN stations USING (location_id)
WHERE hours_covered >= 12 QUALIFY seq_no <= 10
"""

HOURLY_POLLUTANT_MATRIX = f"""
WITH {MEASURED}
SELECT location_id, hour_start, {_POLLUTANT_MEAN_COLUMNS} FROM measured
WHERE pollutant IN ('pm25', 'pm10', 'no2', 'o3', 'so2', 'co') GROUP BY ALL
"""

LOCAL_HOUR_PROFILE = f"""
WITH {MEASURED}, localised AS (
  SELECT measured.*, utc_timestamp + to_minutes(utc_offset_min) AS wall_clock
  FROM measured JOIN stations USING (location_id) WHERE utc_offset_min IS NOT NULL
)
SELECT pollutant, isodow(wall_clock)::INT AS weekday, hour(wall_clock)::INT AS local_hour,
  count(*) AS readings, count(DISTINCT location_id) AS station_count,
  avg(measurement_value) AS mean_value, median(measurement_value) AS median_value
FROM localised GROUP BY ALL
"""

DAILY_AIR_INDEX = f"""
WITH {MEASURED}, rated AS (
  SELECT location_id, reading_date, pollutant AS worst_pollutant,
    100 * avg(measurement_value / daily_limit) AS air_index,
    count(DISTINCT hour_start)::INTEGER AS hours_covered
  FROM measured JOIN pollutants USING (pollutant) WHERE daily_limit > 0 GROUP BY ALL
)
SELECT *, count(*) OVER station_day AS pollutant_count,
  CASE WHEN round(air_index, 6) > 200 THEN 'very_poor' WHEN round(air_index, 6) > 100 THEN 'poor'
       WHEN round(air_index, 6) > 50 THEN 'fair' ELSE 'good' END AS band
FROM rated WINDOW station_day AS (PARTITION BY location_id, reading_date)
QUALIFY row_number() OVER (station_day ORDER BY round(air_index, 6) DESC, worst_pollutant) = 1
"""

POLLUTION_TRENDS = f"""
WITH {MEASURED}, levels AS (
  SELECT location_id, pollutant, reading_date, median(measurement_value) AS level
  FROM measured GROUP BY ALL
), pairs AS (
  SELECT a.*, b.reading_date - a.reading_date AS days,
    if(abs(b.level - a.level) <= 1e-9, 0, b.level - a.level) AS change
  FROM levels a LEFT JOIN levels b
    ON a.location_id = b.location_id AND a.pollutant = b.pollutant AND a.reading_date < b.reading_date
)
SELECT location_id, pollutant, count(DISTINCT reading_date)::INT AS day_count,
  median(change / days) AS slope_per_day, avg(sign(change)) AS tau
FROM pairs GROUP BY ALL
"""

# The standard normal distribution's 97.5th percentile.
_Z_CRITICAL_95 = 1.959963984540054

TREND_SIGNIFICANCE = f"""
WITH {MEASURED}, levels AS (
  SELECT location_id, pollutant, reading_date, median(measurement_value) AS level
  FROM measured GROUP BY ALL
), breaks AS (
  SELECT *, coalesce(level - lag(level) OVER (PARTITION BY location_id, pollutant ORDER BY level) > 1e-9, false) AS new
  FROM levels
), ties AS (
  SELECT location_id, pollutant, tie, count(*) AS t FROM (
    SELECT *, sum(new::INT) OVER (PARTITION BY location_id, pollutant ORDER BY level) AS tie FROM breaks
  ) GROUP BY ALL
), spreads AS (
  SELECT location_id, pollutant, sum(t) AS n,
    sqrt((n * (n - 1) * (2 * n + 5) - sum(t * (t - 1) * (2 * t + 5))) / 18) AS deviation
  FROM ties GROUP BY 1, 2
), pairs AS (
  SELECT location_id, pollutant,
    if(abs(b.level - a.level) <= 1e-9, 0, b.level - a.level) / (b.reading_date - a.reading_date) AS slope
  FROM levels a JOIN levels b USING (location_id, pollutant) WHERE a.reading_date < b.reading_date
), ranked AS (
  SELECT location_id, pollutant, median(slope) AS slope_per_day, sum(sign(slope)) AS balance,
    list(slope ORDER BY slope) AS slopes
  FROM pairs GROUP BY ALL
), tested AS (
  SELECT *, floor((len(slopes) - {_Z_CRITICAL_95} * deviation) / 2)::BIGINT AS outside,
    if(deviation = 0 AND n > 1, 0, (balance - sign(balance)) / deviation) AS z_score
  FROM spreads LEFT JOIN ranked USING (location_id, pollutant)
)
SELECT location_id, pollutant, n::INT AS day_count, slope_per_day,
  if(outside > 0, slopes[outside], NULL) AS slope_low, if(outside > 0, slopes[-outside], NULL) AS slope_high, z_score,
  CASE WHEN z_score > {_Z_CRITICAL_95} THEN 'rising' WHEN z_score < -{_Z_CRITICAL_95} THEN 'falling' ELSE 'unclear' END AS verdict
FROM tested
"""

TREND_BREAKS = f"""
WITH {MEASURED}, levels AS (
  SELECT location_id, pollutant, reading_date, median(measurement_value) AS level
  FROM measured GROUP BY ALL
), splits AS (
  SELECT location_id, pollutant, cut.reading_date AS break_date,
    abs(sum(if(abs(b.level - a.level) <= 1e-9, 0, sign(b.level - a.level))))::DOUBLE AS strength
  FROM levels cut JOIN levels a USING (location_id, pollutant) JOIN levels b USING (location_id, pollutant)
  WHERE a.reading_date < cut.reading_date AND b.reading_date >= cut.reading_date GROUP BY ALL
), strongest AS (
  FROM splits QUALIFY row_number() OVER (PARTITION BY location_id, pollutant ORDER BY strength DESC, break_date) = 1
), sided AS (
  SELECT *, coalesce(reading_date >= break_date, false) AS later,
    level - slope_per_day * (reading_date - min(reading_date) OVER (PARTITION BY location_id, pollutant)) AS detrended
  FROM levels JOIN ({POLLUTION_TRENDS}) USING (location_id, pollutant)
  LEFT JOIN strongest USING (location_id, pollutant)
), fitted AS (
  SELECT *, median(level) OVER (PARTITION BY location_id, pollutant, later) AS part_level,
    median(detrended) OVER (PARTITION BY location_id, pollutant) AS intercept
  FROM sided
), breaks AS (
  SELECT location_id, pollutant, day_count, break_date,
    max(part_level) FILTER (NOT later) AS level_before, max(part_level) FILTER (later) AS level_after,
    if(day_count > 1, least(1, 2 * exp(-6 * pow(max(strength), 2) / (pow(day_count, 3) + pow(day_count, 2)))), NULL)
      AS p_value,
    avg(abs(level - part_level)) AS step_error, avg(abs(detrended - intercept)) AS trend_error
  FROM fitted GROUP BY 1, 2, 3, 4
)
SELECT *, if(p_value < 0.05, if(step_error + 1e-9 < trend_error, 'step', 'drift'), 'unclear') AS shape FROM breaks
"""

BACKGROUND_AND_EXCESS = f"""
WITH {MEASURED}, means AS (
  SELECT location_id, pollutant, hour_start, avg(measurement_value) AS hour_mean FROM measured GROUP BY ALL
), neighbours AS (
  SELECT a.location_id, b.location_id AS peer_id FROM {filter_valid_positions("stations")} a
  JOIN {filter_valid_positions("stations")} b ON a.location_id <> b.location_id AND {distance("a", "b")} <= 25000
), peers AS (
  SELECT n.location_id, pollutant, hour_start, count(*) AS found,
    list_sort(list(hour_mean))[(count(*) + 3) // 4] AS background
  FROM neighbours n JOIN means ON means.location_id = peer_id GROUP BY ALL
)
SELECT means.*, coalesce(found, 0) AS peer_count, background,
  if(hour_mean - background < 1e-9, 0, hour_mean - background) AS local_excess
FROM means LEFT JOIN peers USING (location_id, pollutant, hour_start)
"""
