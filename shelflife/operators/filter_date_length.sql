SELECT * FROM discarded_items WHERE length(date_collected) = 10 AND length(label_date) = 10
