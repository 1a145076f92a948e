-- Once all files are in, the stream's totals are the batch job's.
SELECT * FROM match_inventory
