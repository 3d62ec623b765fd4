SELECT DISTINCT label_date FROM discarded_items
