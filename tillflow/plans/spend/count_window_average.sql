SELECT uid, window_no, last_seq, average FROM full_blocks
