"""Input table schemas for CSV files and streams, which do not provide their own column types.

The first column of each table is its row ID.
"""

# One row per reported flight. Clock times are HHMM numbers, and `cancelled` is the target.
FLIGHTS_SCHEMA = """
    flight_id bigint, cancelled boolean, flight_date string, crs_dep_time bigint, crs_arr_time bigint,
    crs_elapsed_time double, flight_distance double, distance_group bigint, flight_quarter bigint,
    flight_month bigint, day_of_month bigint, day_of_week bigint, marketing_airline_network string,
    code_share_partners string, operating_airline string, tail_number string, origin_airport_id bigint,
    origin_city_market_id bigint, origin_state string, dest_airport_id bigint, dest_city_market_id bigint,
    dest_state string, dep_time_blk string, arr_time_blk string, airline string, origin string, dest string,
    flight_year bigint, dot_id_marketing_airline bigint, iata_code_marketing_airline string,
    flight_number_marketing_airline bigint, dot_id_operating_airline bigint, iata_code_operating_airline string,
    flight_number_operating_airline bigint, origin_airport_seq_id bigint, origin_city_name string,
    origin_state_name string, origin_state_fips bigint, origin_wac bigint, dest_airport_seq_id bigint,
    dest_city_name string, dest_state_name string, dest_state_fips bigint, dest_wac bigint, diverted boolean,
    div_airport_landings bigint, dep_time double, wheels_off double, wheels_on double, arr_time double,
    taxi_out double, taxi_in double, air_time double, actual_elapsed_time double, dep_delay double,
    dep_delay_minutes double, dep_del15 double, departure_delay_groups double, arr_delay double,
    arr_delay_minutes double, arr_del15 double, arrival_delay_groups double
"""

# Flights submitted for encoding and scoring. Rows with the same `request_id` are duplicates.
FLIGHT_REQUESTS_SCHEMA = """
    request_id bigint, sent_at timestamp_ntz, cancelled string, flight_date string, crs_dep_time bigint,
    crs_arr_time bigint, crs_elapsed_time double, flight_distance double, distance_group bigint,
    flight_quarter bigint, flight_month bigint, day_of_month bigint, day_of_week bigint,
    marketing_airline_network string, code_share_partners string, operating_airline string, tail_number string,
    origin_airport_id bigint, origin_city_market_id bigint, origin_state string, dest_airport_id bigint,
    dest_city_market_id bigint, dest_state string, dep_time_blk string, arr_time_blk string
"""

# One row per road accident report. `crash_type` is the target.
ACCIDENTS_SCHEMA = """
    crash_id bigint, crash_date string, traffic_control_device string, weather_condition string,
    lighting_condition string, first_crash_type string, trafficway_type string, alignment string,
    roadway_surface_cond string, road_defect string, crash_type string, intersection_related_i string,
    damage string, prim_contributory_cause string, most_severe_injury string, num_units bigint,
    injuries_total double, injuries_fatal double, injuries_incapacitating double,
    injuries_non_incapacitating double, injuries_reported_not_evident double, injuries_no_indication double,
    crash_hour bigint, crash_day_of_week bigint, crash_month bigint
"""

# Vehicle counts per road sensor and 15-minute slot. A higher `reading_id` supersedes earlier readings for that slot.
TRAFFIC_COUNTS_SCHEMA = """
    reading_id bigint, sensor_id bigint, slot_start timestamp_ntz, received_at timestamp_ntz, day_name string,
    car_count bigint, bike_count bigint, bus_count bigint, truck_count bigint, total bigint,
    traffic_situation string
"""

# Predictions from external classifiers. Rows with the same `prediction_id` are duplicates.
PREDICTION_LOG_SCHEMA = """
    prediction_id bigint, model_name string, split_name string, actual bigint, predicted bigint, score double
"""

TABLE_SCHEMAS = {
    "flights": FLIGHTS_SCHEMA,
    "flight_requests": FLIGHT_REQUESTS_SCHEMA,
    "accidents": ACCIDENTS_SCHEMA,
    "traffic_counts": TRAFFIC_COUNTS_SCHEMA,
    "prediction_log": PREDICTION_LOG_SCHEMA,
}


def get_column_types(schema: str) -> dict[str, str]:
    """Parse one of this module's schemas into a mapping of column name to type, in column order."""
    return dict(column.split() for column in schema.split(","))
