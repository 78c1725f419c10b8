SELECT trace_id, len(regexp_extract_all(outputs[1].text, '[^${white_space}]+'))::INT AS words, words < 350 AS passed FROM traces
