from blobcatalog.cli import main

main()
