-- The five detector inputs, standardised within each scope and pollutant.
-- uses: build_event_features
WITH inputs AS (
    SELECT scope, scope_id, parameter, local_date, asinh(level) AS x_level, asinh(z) AS x_z, asinh(rate) AS x_rate,
           agreement AS x_agreement, comovement::DOUBLE AS x_comovement
    FROM build_event_features WHERE z IS NOT NULL
)
SELECT scope, scope_id, parameter, local_date,
       coalesce(CASE WHEN stddev_pop(COLUMNS('^x_.*')) OVER space >= 1e-9
                     THEN (COLUMNS('^x_.*') - avg(COLUMNS('^x_.*')) OVER space) / stddev_pop(COLUMNS('^x_.*')) OVER space
                END, 0) AS "\0"
FROM inputs WINDOW space AS (PARTITION BY scope, parameter)
