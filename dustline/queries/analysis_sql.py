"""DuckDB reference SQL for the queries in ``analysis``."""

from dustline.queries.shared_sql import (
    IS_AFTER_GAP,
    CATEGORIES,
    DAILY_PM25_CTE,
    HEAT_INDEX,
    HOURLY_PM25_CTE,
    IS_INDOOR,
    LOCAL_DATE,
    IS_OUTDOOR,
    READINGS_CTE,
    PM25_VALUES_CTE,
    category_case_sql,
    local_midnight_sql,
    number_runs_sql,
)

HEAT_INDEX_READINGS = f"""
    WITH {READINGS_CTE} SELECT device, ts, temp_f, rh, {HEAT_INDEX} AS heat_index FROM readings"""

CATEGORY_DAYS = f"""
    WITH {DAILY_PM25_CTE},
    streaks AS (
        SELECT device, category, count(*) AS length
        FROM (
            SELECT device, {category_case_sql("level", CATEGORIES)} AS category, local_date
                - (row_number() OVER (PARTITION BY device, category ORDER BY local_date))::INT AS run
            FROM daily)
        GROUP BY device, category, run)
    SELECT device, category, sum(length)::BIGINT AS day_count,
        day_count / sum(day_count) OVER (PARTITION BY device) AS day_share,
        max(length) AS longest_streak
    FROM streaks GROUP BY device, category"""

NOWCAST_AQI = f"""
    WITH {HOURLY_PM25_CTE},
    windows AS (
        SELECT now.device, now.ts, greatest(now.level, 0) AS pm_2_5, greatest(past.level, 0) AS past_level, age,
            min(past_level) OVER w AS lowest, max(past_level) OVER w AS highest,
            pow(if(highest = 0, 1, greatest(lowest / highest, 0.5)), age) AS weight
        FROM (SELECT *, unnest(range(12)) AS age FROM hourly) AS now
            JOIN hourly AS past ON past.device = now.device AND past.ts = now.ts - to_hours(age)
        WINDOW w AS (PARTITION BY now.device, now.ts)),
    nowcasts AS (
        SELECT device, ts, pm_2_5, count(*)::INT AS hour_count,
            if(bool_or(age IN (1, 2)), sum(weight * past_level) / sum(weight), NULL) AS pm_nowcast
        FROM windows GROUP BY ALL)
    SELECT *, CASE
            WHEN pm_nowcast <= 12 THEN pm_nowcast * 50 / 12
            WHEN pm_nowcast <= 35.4 THEN 50 + (pm_nowcast - 12) * 50 / 23.4
            WHEN pm_nowcast <= 55.4 THEN 100 + (pm_nowcast - 35.4) * 50 / 20
            WHEN pm_nowcast <= 150.4 THEN 150 + (pm_nowcast - 55.4) * 50 / 95
            WHEN pm_nowcast <= 350.4 THEN 200 + (pm_nowcast - 150.4)
            ELSE 400 + (pm_nowcast - 350.4) * 100 / 150 END AS pm_aqi
    FROM nowcasts"""

ROLLING_24H_PM25 = f"""
    WITH {READINGS_CTE}
    SELECT device, ts, count(pm_2_5) OVER w AS value_count, avg(pm_2_5) OVER w AS pm_2_5_24h
    FROM readings
    WINDOW w AS (PARTITION BY device ORDER BY epoch_us(ts) RANGE 86399999999 PRECEDING)"""

_EPISODES = number_runs_sql(
    f"pm WHERE {IS_INDOOR}", f"lag(pm_2_5) OVER w <= 35.4 OR {IS_AFTER_GAP}"
)

PM25_EPISODES = f"""
    WITH {PM25_VALUES_CTE}
    SELECT device, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS readings,
        avg(pm_2_5) AS pm_mean, max(pm_2_5) AS pm_peak, first(ts ORDER BY pm_2_5 DESC, ts) AS peak_ts
    FROM {_EPISODES} WHERE pm_2_5 > 35.4 GROUP BY device, run_no"""

TIME_WEIGHTED_EXPOSURE = f"""
    WITH {PM25_VALUES_CTE},
    holds AS (
        SELECT *, least(lead(ts) OVER (PARTITION BY device ORDER BY ts), ts + INTERVAL 1 HOUR) AS ends
        FROM pm WHERE {IS_INDOOR}),
    parts AS (
        SELECT *, (epoch_us(least(ends, {local_midnight_sql("local_date + 1")}))
            - epoch_us(greatest(ts, {local_midnight_sql("local_date")}))) / 3600e6 AS hours
        FROM (SELECT *, {LOCAL_DATE} + unnest([0, 1]) AS local_date FROM holds))
    SELECT device, local_date, sum(hours) AS hours_covered,
        sum(hours * pm_2_5) / sum(hours) AS pm_2_5_weighted,
        sum(if(pm_2_5 > 35.4, hours, 0)) AS hours_above
    FROM parts WHERE hours > 0 GROUP BY ALL"""

HEAT_SPELLS = f"""
    WITH hot AS (
        SELECT device, {LOCAL_DATE} AS day, heat_index
        FROM ({HEAT_INDEX_READINGS}) WHERE {IS_INDOOR} AND heat_index IS NOT NULL
        QUALIFY avg((heat_index >= 90)::INT) OVER (PARTITION BY device, day) >= 0.25)
    SELECT device, min(day) AS first_date, max(day) AS last_date, count(DISTINCT day) AS day_count,
        avg(heat_index) AS heat_index_mean, max(heat_index) AS heat_index_max
    FROM (SELECT *, day - (dense_rank() OVER (PARTITION BY device ORDER BY day))::INT AS run FROM hot)
    GROUP BY device, run"""

OUTDOOR_ASOF_ALIGNMENT = f"""
    WITH {READINGS_CTE},
    outside AS (
        SELECT ts AS outdoor_ts, pm_2_5 AS outdoor_pm_2_5, temp_f AS outdoor_temp_f
        FROM readings WHERE {IS_OUTDOOR} AND pm_2_5 IS NOT NULL),
    inside AS (
        SELECT device, ts, pm_2_5, temp_f,
            CASE WHEN outdoor_ts >= ts - INTERVAL 1 HOUR THEN outdoor_ts END AS outdoor_ts
        FROM readings ASOF LEFT JOIN outside ON ts >= outdoor_ts WHERE {IS_INDOOR})
    SELECT * FROM inside LEFT JOIN outside USING (outdoor_ts)"""

INDOOR_OUTDOOR_DAILY = f"""
    WITH {READINGS_CTE},
    days AS (
        SELECT device, {LOCAL_DATE} AS local_date, avg(pm_2_5) AS pm, avg(temp_f) AS temp_f
        FROM readings GROUP BY ALL)
    SELECT inside.device, local_date, inside.pm AS indoor_pm_2_5, outside.pm AS outdoor_pm_2_5,
        CASE WHEN outside.pm > 0 THEN inside.pm / outside.pm END AS pm_ratio,
        inside.temp_f AS indoor_temp_f, outside.temp_f AS outdoor_temp_f
    FROM (SELECT * FROM days WHERE {IS_INDOOR}) AS inside
        LEFT JOIN (SELECT * FROM days WHERE {IS_OUTDOOR}) AS outside USING (local_date)"""

_LAGGED = f"""{HOURLY_PM25_CTE},
    lagged AS (
        SELECT inside.device, lag_hours, inside.level AS y, outside.level AS x
        FROM (SELECT * FROM hourly WHERE {IS_INDOOR}) AS inside
            JOIN (SELECT *, unnest(range(7))::INT AS lag_hours FROM hourly WHERE {IS_OUTDOOR}) AS outside
                ON inside.ts = outside.ts + to_hours(lag_hours))"""

OUTDOOR_LAG_CORRELATION = f"""
    WITH {_LAGGED}
    SELECT *, correlation IS NOT NULL AND row_number() OVER (
        PARTITION BY device ORDER BY correlation::DECIMAL(14, 12) DESC, lag_hours) = 1 AS is_best
    FROM (
        SELECT device, lag_hours, count(*) AS pairs,
            CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation
        FROM lagged GROUP BY ALL HAVING pairs >= 12)"""

FIT_INFILTRATION = f"""
    WITH {_LAGGED}
    SELECT device, count(*) AS pairs,
        CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS infiltration,
        CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS indoor_base,
        CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
    FROM lagged WHERE lag_hours = 0 GROUP BY device HAVING pairs >= 12"""

_DECAYS = number_runs_sql(
    f"pm WHERE {IS_INDOOR} AND pm_2_5 > 0",
    f"pm_2_5 >= lag(pm_2_5) OVER w OR {IS_AFTER_GAP}",
)

FIT_CLEARANCE_RATES = f"""
    WITH {PM25_VALUES_CTE},
    rates AS (
        SELECT device, -regr_slope(ln(pm_2_5), hours) AS rate
        FROM (
            SELECT *,
                (epoch_us(ts) - min(epoch_us(ts)) OVER (PARTITION BY device, run_no)) / 3600e6 AS hours
            FROM {_DECAYS})
        GROUP BY device, run_no HAVING count(*) >= 4 AND max(pm_2_5) > 35.4)
    SELECT device, count(*) AS decays, median(rate) AS rate_per_hour,
        60 * ln(2) / rate_per_hour AS half_life_minutes
    FROM rates GROUP BY device"""
