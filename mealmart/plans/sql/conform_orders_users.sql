SELECT * FROM orders_users_master
