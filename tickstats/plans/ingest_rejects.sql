-- Refused poller responses with the first reason they fail.
SELECT fetch_id, request_symbol, received_at, http_status, reason FROM ({classified_quotes}) WHERE reason IS NOT NULL
