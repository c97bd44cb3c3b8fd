SELECT worker, logged_at, uid, product FROM audit_records
