trim(regexp_replace(
    regexp_replace(content, '([\p{L}\p{N}_])-[${white_space}]*\n[${white_space}]*([\p{L}\p{N}_])', '\1\2', 'g'),
    '[${white_space}]+', ' ', 'g'), ' ')
