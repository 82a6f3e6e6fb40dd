-- One row per non-null value of a numeric flight variable. The measures are the variables stored as doubles.
flight_texts AS (
    SELECT * FROM (SELECT flight_id, cancelled AS class, COLUMNS(* EXCLUDE flight_id)::VARCHAR FROM flights)
    UNPIVOT (v FOR column_name IN (* EXCLUDE (flight_id, class)))
),
numbers AS (
    SELECT flight_id, class, column_name, data_type, TRY_CAST(v AS DOUBLE) AS x
    FROM flight_texts JOIN information_schema.columns USING (column_name)
    WHERE table_name = 'flights' AND data_type IN ('BIGINT', 'DOUBLE')
),
measures AS (
    SELECT * FROM numbers WHERE data_type = 'DOUBLE'
),
number_columns AS (
    SELECT column_name FROM information_schema.columns
    WHERE table_name = 'flights' AND data_type IN ('BIGINT', 'DOUBLE') AND column_name <> 'flight_id'
),
