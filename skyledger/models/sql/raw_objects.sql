-- Raw rows with their payload as doc if it is a JSON object.
SELECT *, CASE WHEN json_type(try_cast(api_response AS JSON)) = 'OBJECT' THEN api_response::JSON END AS doc
FROM raw_weather
