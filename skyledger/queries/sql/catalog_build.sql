SELECT * FROM built_links
