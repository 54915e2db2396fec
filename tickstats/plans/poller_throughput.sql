-- Request rate and duration per poller and UTC minute.
SELECT poller, make_timestamp(epoch_us(received_at) - epoch_us(received_at) % 60000000) AS minute,
       count(*) AS fetches, count(http_status) AS responded, avg(elapsed_ms::DOUBLE) AS mean_elapsed_ms,
       max(elapsed_ms) AS max_elapsed_ms, count(DISTINCT request_symbol) AS distinct_symbols
FROM quote_fetches GROUP BY ALL
