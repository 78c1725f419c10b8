list_aggregate(list_transform(outputs, lambda part: part.text), 'string_agg', '')
