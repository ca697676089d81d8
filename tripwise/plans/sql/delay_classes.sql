SELECT * FROM (VALUES (0, 'on_time'), (1, 'minor'), (2, 'major')) AS classes (delay_class, class_name)
