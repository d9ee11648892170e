-- uses: category_indexes
SELECT coalesce(list(label ORDER BY label_index) FILTER (feature = 'side'), []) AS sides,
    coalesce(list(label ORDER BY label_index) FILTER (feature = 'symbol'), []) AS symbols
FROM category_indexes
