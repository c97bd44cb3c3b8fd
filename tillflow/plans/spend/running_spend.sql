SELECT seq, uid, purchase_no, total FROM numbered_purchases
