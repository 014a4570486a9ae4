SELECT * FROM display_fields
