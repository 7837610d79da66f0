SELECT *, 'tables' AS only_in FROM (SELECT * FROM top_products EXCEPT SELECT * FROM top_products_documents)
UNION ALL
SELECT *, 'documents' FROM (SELECT * FROM top_products_documents EXCEPT SELECT * FROM top_products)
