-- PM2.5 and PM10 side by side, with their correlation over 14 days.
-- uses: baseline_deviation
SELECT location_id, local_date, fine.z AS pm25_z, coarse.z AS pm10_z,
       CASE WHEN fine.z + coarse.z IS NOT NULL THEN fine.z >= 2 AND coarse.z >= 2 END AS rising_together,
       count(*) OVER recent AS paired_days,
       CASE WHEN paired_days >= 5 AND stddev_samp(fine.level) OVER recent >= 1e-6
                 AND stddev_samp(coarse.level) OVER recent >= 1e-6
            THEN corr(fine.level, coarse.level) OVER recent END AS correlation
FROM baseline_deviation AS fine JOIN baseline_deviation AS coarse USING (location_id, local_date)
WHERE fine.parameter = 'pm25' AND coarse.parameter = 'pm10'
WINDOW recent AS (PARTITION BY location_id ORDER BY local_date RANGE BETWEEN INTERVAL 13 DAYS PRECEDING AND CURRENT ROW)
