SELECT window_start, table_name, id, row_count, review_count, mean_rating FROM listed_ids
