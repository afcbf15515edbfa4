SELECT * FROM code_list
