SELECT * FROM business_items
