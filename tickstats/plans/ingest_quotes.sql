-- Valid poller responses as typed ticks stamped with their receive time.
SELECT fetch_id, symbol, price, received_at AS "timestamp" FROM ({classified_quotes}) WHERE reason IS NULL
