-- Once all files are in, the stream's inventory is the batch job's.
SELECT cd, ad_placement, inventory FROM placement_inventory
