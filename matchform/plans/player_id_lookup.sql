SELECT league, 'Vell' AS web_name, min(element) AS element FROM els WHERE web_name = 'Vell' GROUP BY league
