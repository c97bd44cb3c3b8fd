SELECT uid, arg_max(average, window_no) AS average FROM full_blocks GROUP BY uid
