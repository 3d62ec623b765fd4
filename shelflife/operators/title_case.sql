SELECT id,
  array_to_string(list_transform(string_split(retailer_type, ' '), lambda w: concat(upper(w[1]), lower(w[2:]))), ' ') AS retailer_type,
  array_to_string(list_transform(string_split(food_type, ' '), lambda w: concat(upper(w[1]), lower(w[2:]))), ' ') AS food_type,
  array_to_string(list_transform(string_split(food_detail, ' '), lambda w: concat(upper(w[1]), lower(w[2:]))), ' ') AS food_detail
FROM discarded_items
