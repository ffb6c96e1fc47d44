-- One row per call, with its parsed body and the reason for rejecting it.
SELECT *, CASE WHEN transport_error IS NOT NULL OR status_code IS NULL THEN 'transport'
               WHEN status_code BETWEEN 400 AND 599 THEN 'http'
               WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unparsable'
               WHEN list_contains(json_keys(doc), 'error') THEN 'api_error' END AS reason
FROM (SELECT *, try_cast(body AS JSON) AS doc FROM (SELECT DISTINCT * FROM api_responses))
