SELECT DISTINCT request_id, seq, item.type, item.role, item.call_id, item.name, item.arguments,
       CASE WHEN item.content IS NOT NULL
            THEN coalesce(list_aggregate(list_transform(item.content, lambda part: part.text), 'string_agg', ''), '') END AS content
FROM response_events WHERE event_type = 'response.output_item.done'
