"""Jobs that turn users and purchases into transport orders, and audit them."""
