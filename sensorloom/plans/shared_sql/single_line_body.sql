replace(replace(body, chr(13), ' '), chr(10), ' ')
