SELECT DISTINCT * FROM discarded_items
