-- Flights and accidents with their date text parsed; null unless it is valid and in the expected format.
dated_flights AS (
    SELECT *, CASE WHEN regexp_full_match(flight_date, '\d\d[-/]\d\d[-/]\d{4}')
                   THEN try_strptime(replace(flight_date, '/', '-'), '%d-%m-%Y') END AS moment
    FROM flights
),
dated_accidents AS (
    SELECT *, CASE WHEN regexp_full_match(crash_date, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d [AP]M')
                   THEN try_strptime(crash_date, '%m/%d/%Y %I:%M:%S %p') END AS moment
    FROM accidents
),
