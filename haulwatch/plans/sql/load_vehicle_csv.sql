SELECT * FROM {{exported_register}}
