-- One row per train record and flight feature, with the feature's place in the table.
cells AS (
    SELECT record_id, cancelled, column_name AS feature, ordinal_position AS place, x
    FROM (FROM flight_features UNPIVOT (x FOR column_name IN (* EXCLUDE (record_id, split_name, cancelled))))
    JOIN information_schema.columns USING (column_name)
    WHERE table_name = 'flight_features' AND split_name = 'train'
),
