SELECT * FROM published_items
