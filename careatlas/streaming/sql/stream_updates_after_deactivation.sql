SELECT DISTINCT update_id, notice.received_at AS notice_at, npi, record.received_at AS update_at, file_date
FROM provider_updates AS record JOIN deactivations AS notice USING (npi)
WHERE record.received_at BETWEEN notice.received_at AND notice.received_at + INTERVAL 720 HOURS
