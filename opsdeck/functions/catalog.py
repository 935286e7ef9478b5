"""The load tool's routine catalog: which routines each database offers per CRUD type.

Routine names, database names and type weights must equal the load tool's,
since request logs and call events carry them as labels.  SQL Server runs
offer no deletes.
"""

from __future__ import annotations

DATABASES = ["hotel_booking", "e_commerce", "erp_system", "hrm_tool", "department_store"]

# Routines per database and CRUD type (PostgreSQL runs).
ROUTINES = {
    "hotel_booking": {
        "C": ["hotel_create_reservation", "hotel_create_review"],
        "R": ["hotel_read_guest", "hotel_read_invoice", "hotel_read_room"],
        "U": ["hotel_update_housekeeping", "hotel_update_reservation"],
        "D": ["hotel_delete_housekeeping", "hotel_delete_review"],
    },
    "e_commerce": {
        "C": ["ecom_create_product", "ecom_create_order"],
        "R": ["ecom_read_product", "ecom_read_order", "ecom_read_customer"],
        "U": ["ecom_update_review", "ecom_update_order"],
        "D": ["ecom_delete_review", "ecom_delete_cart"],
    },
    "erp_system": {
        "C": ["erp_create_timesheet", "erp_create_project"],
        "R": ["erp_read_employee", "erp_read_employee_detail", "erp_read_project"],
        "U": ["erp_update_timesheet", "erp_update_employee"],
        "D": ["erp_delete_timesheet", "erp_delete_leave"],
    },
    "hrm_tool": {
        "C": ["hrm_create_enrollment", "hrm_create_attendance"],
        "R": ["hrm_read_employee", "hrm_read_enrollment", "hrm_read_organization"],
        "U": ["hrm_update_enrollment", "hrm_update_employee"],
        "D": ["hrm_delete_enrollment", "hrm_delete_attendance"],
    },
    "department_store": {
        "C": ["dept_create_movement"],
        "R": ["dept_read_product", "dept_read_inventory", "dept_read_promotion"],
        "U": ["dept_update_movement", "dept_update_product"],
        "D": ["dept_delete_movement", "dept_delete_promotion"],
    },
}

# CRUD type weights per server kind.
TYPE_WEIGHTS = {
    "postgres": {"C": 1, "R": 3, "U": 1, "D": 1},
    "sqlserver": {"C": 1, "R": 3, "U": 1},
}

# Web-shop routines whose key argument names a row of a stored table: (table, key column).
ECOM_TARGETS = {
    "ecom_read_product": ("shop_products", "product_id"),
    "ecom_read_order": ("shop_orders", "order_id"),
    "ecom_read_customer": ("shop_customers", "customer_id"),
    "ecom_update_review": ("product_reviews", "review_id"),
    "ecom_update_order": ("shop_orders", "order_id"),
    "ecom_delete_review": ("product_reviews", "review_id"),
    "ecom_delete_cart": ("shop_orders", "order_id"),
}

ORDER_STATUSES = ["pending", "processing", "shipped", "delivered", "cancelled"]

# User profiles of the profile-based load: (user name, database, read/write ratio).  A write picked
# for a profile turns into a random read of its database with probability equal to the ratio.
USER_PROFILES = [
    ("hotel_agent", "hotel_booking", 0.6),
    ("ecom_manager", "e_commerce", 0.5),
    ("erp_operator", "erp_system", 0.5),
    ("hr_manager", "hrm_tool", 0.6),
    ("store_clerk", "department_store", 0.4),
    ("hotel_guest", "hotel_booking", 1.0),
    ("ecom_shopper", "e_commerce", 0.3),
    ("erp_finance", "erp_system", 0.7),
    ("hr_recruiter", "hrm_tool", 0.5),
    ("store_manager", "department_store", 0.5),
]
