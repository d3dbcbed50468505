-- The scaled points, with an id that rises with their key.
-- uses: scale_event_features
SELECT *, row_number() OVER (ORDER BY scope, parameter, scope_id, local_date) AS id FROM scale_event_features
