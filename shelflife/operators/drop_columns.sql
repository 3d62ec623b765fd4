SELECT * EXCLUDE (id, image_id, label_explanation) FROM discarded_items
