SELECT * FROM (VALUES
    ('food', ['f_id', 'item', 'veg_or_non_veg']),
    ('restaurant', ['id', 'name', 'city', 'rating', 'rating_count', 'cost', 'cuisine', 'lic_no',
                    'link', 'address', 'menu']),
    ('menu', ['menu_id', 'r_id', 'f_id', 'cuisine', 'price']),
    ('users', ['user_id', 'name', 'email', 'password', 'age', 'gender', 'marital_status',
               'occupation', 'monthly_income', 'educational_qualifications', 'family_size']),
    ('orders', ['order_date', 'sales_qty', 'sales_amount', 'currency', 'user_id', 'r_id'])
) AS layouts(entity, expected)
