SELECT id, nome, email, resumo FROM registry_users ORDER BY id
