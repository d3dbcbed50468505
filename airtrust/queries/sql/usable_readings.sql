-- Pollutant concentrations in the canonical unit.
SELECT * FROM measurements
WHERE parameter IN ('pm25', 'pm10', 'o3', 'no2', 'so2', 'co') AND unit = 'µg/m³' AND value IS NOT NULL
