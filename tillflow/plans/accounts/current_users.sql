SELECT id, first_name, last_name, email, gender, ip_address, address, seq FROM latest_users
