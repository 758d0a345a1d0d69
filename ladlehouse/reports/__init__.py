"""Reports on menus, orders, customers, restaurants and couriers, computed directly from staging."""
