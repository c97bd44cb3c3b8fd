SELECT uid, purchase_no, seq, total FROM numbered_purchases WHERE purchase_no % 5 = 0
