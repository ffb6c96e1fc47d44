"""Input table schemas. All timestamps are timezone-naive UTC."""

RAW_WEATHER = """
    id bigint, city_name string, api_response string,
    api_call_timestamp timestamp_ntz, ingestion_timestamp timestamp_ntz, source string"""

API_RESPONSES = """
    arrival_seq bigint, city_name string, called_at timestamp_ntz,
    status_code int, body string, transport_error string"""

LOAD_DOCUMENTS = "document_seq bigint, batch_id bigint, document_json string"

CITIES = "city_id bigint, city_name string, country string, latitude double, longitude double"

CITY_CSV_LINES = "line_id bigint, edition int, line_text string"

POLL_LIST = "request_id bigint, city_name string, listed_from timestamp_ntz, listed_until timestamp_ntz"

INPUT_TABLES = {
    "raw_weather": RAW_WEATHER,
    "api_responses": API_RESPONSES,
    "load_documents": LOAD_DOCUMENTS,
    "cities": CITIES,
    "city_csv_lines": CITY_CSV_LINES,
    "poll_list": POLL_LIST,
}
