-- Every overlap of a report with a billed break.
SELECT cd, content_id, dw_d_id, (least(end_s, break_end) - greatest(start_s, break_start))::BIGINT AS seconds
FROM billed_spans JOIN clean_break_list USING (cd, content_id)
WHERE mode = 'previous_row' AND seconds > 0
