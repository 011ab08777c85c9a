SELECT * FROM (${lists_and_later_error -3})
