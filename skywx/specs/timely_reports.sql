-- Reports that arrived within a minute.
SELECT * FROM $home_reports WHERE floor(epoch(ingest_time)) - epoch(aviation_time) <= 60
